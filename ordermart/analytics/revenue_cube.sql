-- Totals for every subset of country, month and status.
SELECT grouping(country, month_label, status)::INT AS rolled_up,
       country, month_label AS order_month, status,
       count(order_id) AS total_order_count,
       count(DISTINCT customer_id) AS n_customers,
       round(sum(money), 2)::DOUBLE AS total_order_amount,
       floor(200 * sum(money) + count(order_id))::BIGINT // nullif(2 * count(order_id), 0) / 100 AS aov
FROM enriched_orders
GROUP BY CUBE (country, month_label, status)
HAVING count(*) > 0
