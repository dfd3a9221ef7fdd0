-- Monthly revenue under the version valid at the end of each order's day.
SELECT country, strftime(order_date, '%Y-%m') AS order_month,
       count(order_id) AS total_order_count,
       round(sum(money), 2)::DOUBLE AS total_order_amount,
       floor(200 * sum(money) + count(order_id))::BIGINT // nullif(2 * count(order_id), 0) / 100 AS aov
FROM valid_orders AS orders
ASOF LEFT JOIN customer_profile_history AS versions
  ON versions.customer_id = orders.customer_id AND order_date + INTERVAL 1 DAY > valid_from
WHERE order_date IS NOT NULL
GROUP BY ALL
