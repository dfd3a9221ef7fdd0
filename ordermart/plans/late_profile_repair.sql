-- Each order takes the profile of the first refresh, from its own on, that knows its customer.
SELECT country, date_trunc('month', order_date)::TIMESTAMP AS order_month,
       count(order_id) AS total_order_count,
       round(sum(money), 2)::DOUBLE AS total_order_amount,
       floor(200 * sum(money) + count(order_id))::BIGINT // nullif(2 * count(order_id), 0) / 100 AS aov,
       count(*) FILTER (known_at > orders.load_no) AS n_repaired
FROM valid_orders AS orders
LEFT JOIN (
    SELECT DISTINCT ON (known_at, customer_id) *, min(load_no) OVER (PARTITION BY customer_id) AS since
    FROM (SELECT *, unnest(range(load_no, 4)) AS known_at FROM cleaned_profiles)
    ORDER BY created_ts DESC NULLS LAST, customer_name DESC NULLS LAST, email DESC, country DESC
) AS known ON known.customer_id = orders.customer_id AND known_at = greatest(orders.load_no, since)
GROUP BY 1, 2
