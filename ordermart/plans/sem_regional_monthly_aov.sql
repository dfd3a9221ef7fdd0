-- Monthly regional totals. The average is rounded half-up in whole cents.
SELECT country, month_start AS order_month,
       count(order_id) AS total_order_count,
       round(sum(money), 2)::DOUBLE AS total_order_amount,
       floor(200 * sum(money) + count(order_id))::BIGINT // nullif(2 * count(order_id), 0) / 100 AS aov
FROM enriched_orders
GROUP BY ALL
