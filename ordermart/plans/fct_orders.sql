-- The order facts.
SELECT order_id, customer_id, amount, status, order_date
FROM valid_orders
