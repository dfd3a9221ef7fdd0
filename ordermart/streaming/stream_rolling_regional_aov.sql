-- Regional totals over the seven days from each day on.
SELECT country, window_start,
       count(order_id) AS total_order_count,
       round(sum(money), 2)::DOUBLE AS total_order_amount,
       floor(200 * sum(money) + count(order_id))::BIGINT // nullif(2 * count(order_id), 0) / 100 AS aov
FROM (SELECT *, order_date - unnest(range(7))::INT AS window_start FROM enriched_orders)
WHERE order_date IS NOT NULL
GROUP BY ALL
