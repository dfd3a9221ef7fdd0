-- Every customer's rounded totals for each month.
SELECT customer_id, customer_name, country, month_label AS order_month,
       count(order_id) AS total_order_count,
       round(sum(money), 2)::DOUBLE AS total_order_amount,
       floor(200 * sum(money) + count(order_id))::BIGINT // nullif(2 * count(order_id), 0) / 100
           AS avg_order_value
FROM enriched_orders
GROUP BY ALL
