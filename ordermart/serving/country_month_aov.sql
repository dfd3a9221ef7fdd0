-- Taiwan in March 2025.
SELECT *
FROM regional_aov_history
WHERE country = 'Taiwan' AND order_month = '2025-03'
