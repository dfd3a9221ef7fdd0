-- Every region in the second quarter of 2025.
SELECT *
FROM regional_aov_history
WHERE order_month BETWEEN '2025-04' AND '2025-06'
