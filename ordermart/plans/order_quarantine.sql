-- The raw orders without a valid amount, and why.
SELECT order_id, customer_id, CASE WHEN isfinite(raw.amount) THEN raw.amount END AS amount,
       status, order_dt, loaded_at, 'valid_amount' AS rule_name,
       CASE WHEN raw.amount IS NULL THEN 'missing'
            WHEN NOT isfinite(raw.amount) THEN 'not_finite'
            WHEN raw.amount = 0 THEN 'zero'
            WHEN raw.amount < 0 THEN 'negative' END AS reason
FROM raw_order_transactions AS raw
WHERE reason IS NOT NULL
