-- The wide order table.
SELECT order_id, customer_id, amount, status, order_date, customer_name, email, country
FROM enriched_orders
