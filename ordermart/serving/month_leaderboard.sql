-- All customers of January 2025, ranked by revenue.
SELECT *, rank() OVER (ORDER BY total_order_amount DESC) AS spend_rank
FROM customer_month_totals
WHERE order_month = '2025-01'
