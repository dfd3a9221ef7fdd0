-- The wide order table as CSV gives it back: empty text turns null.
SELECT nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id, amount,
       nullif(status, '') AS status, order_date, nullif(customer_name, '') AS customer_name,
       email, country
FROM fct_orders_extended
