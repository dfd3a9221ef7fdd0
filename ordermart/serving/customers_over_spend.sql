-- The customers who spent more than 5,000 in 2025.
SELECT customer_id, customer_name, country,
       count(order_id) AS total_order_count,
       round(sum(money), 2)::DOUBLE AS total_order_amount,
       floor(200 * sum(money) + count(order_id))::BIGINT // nullif(2 * count(order_id), 0) / 100
           AS avg_order_value
FROM enriched_orders
WHERE year(order_date) = 2025 AND customer_id IS NOT NULL
GROUP BY ALL
HAVING round(sum(money), 2) > 5000
