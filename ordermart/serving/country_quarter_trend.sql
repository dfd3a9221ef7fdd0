-- Taiwan in the first quarter of 2025.
SELECT *
FROM regional_aov_history
WHERE country = 'Taiwan' AND order_month BETWEEN '2025-01' AND '2025-03'
