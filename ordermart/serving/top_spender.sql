-- The biggest customer of January 2025.
SELECT *
FROM customer_month_totals
WHERE order_month = '2025-01' AND customer_id IS NOT NULL
ORDER BY total_order_amount DESC, customer_id
LIMIT 1
