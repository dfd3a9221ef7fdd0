-- The customer semantic table as JSON gives it back.
SELECT * REPLACE (strftime(order_month, '%Y-%m-%d %H:%M:%S') AS order_month), 7 AS n_keys
FROM sem_customer_transaction_summary
