-- The latest valid record of each order.
SELECT DISTINCT ON (order_id) order_id, customer_id, amount, status, order_date, loaded_at,
       count(*) OVER (PARTITION BY order_id) AS n_records
FROM valid_orders
WHERE order_id IS NOT NULL
ORDER BY loaded_at DESC, amount DESC, status DESC NULLS LAST, customer_id DESC NULLS LAST,
         order_date DESC NULLS LAST
