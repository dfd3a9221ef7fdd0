-- Each order with the profile that was the latest one known at its refresh.
SELECT order_id, orders.customer_id, amount, status, order_date, customer_name, email, country,
       orders.load_no AS refresh_no
FROM valid_orders AS orders
LEFT JOIN (
    SELECT DISTINCT ON (known_at, customer_id) *
    FROM (SELECT *, unnest(range(load_no, 4)) AS known_at FROM cleaned_profiles)
    ORDER BY created_ts DESC NULLS LAST, customer_name DESC NULLS LAST, email DESC, country DESC
) AS known ON known.customer_id = orders.customer_id AND known_at = orders.load_no
