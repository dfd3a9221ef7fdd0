-- The order facts, with the amount also as an exact decimal, and the load they came in.
SELECT order_id, customer_id, amount, status,
       CASE WHEN regexp_full_match(order_dt, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d{8}')
                 AND order_dt NOT LIKE '0000%'
            THEN try_strptime(regexp_replace(order_dt, '[-/]', '', 'g'), '%Y%m%d')::DATE
       END AS order_date,
       amount::VARCHAR::DECIMAL(30, 12) AS money,
       loaded_at,
       1 + (loaded_at >= '2025-01-01')::INT + (loaded_at >= '2025-07-01')::INT AS load_no
FROM raw_order_transactions
WHERE amount > 0 AND isfinite(amount)
