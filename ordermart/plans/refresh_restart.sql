-- The regional table of an undisturbed refresh, with the orders behind each row.
SELECT country, month_start AS order_month,
       count(order_id) AS total_order_count,
       round(sum(money), 2)::DOUBLE AS total_order_amount,
       floor(200 * sum(money) + count(order_id))::BIGINT // nullif(2 * count(order_id), 0) / 100 AS aov,
       count(*) AS n_rows
FROM enriched_orders
GROUP BY ALL
