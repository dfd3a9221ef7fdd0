-- Taiwan and Japan in the first quarter of 2025.
SELECT *
FROM regional_aov_history
WHERE country IN ('Taiwan', 'Japan') AND order_month BETWEEN '2025-01' AND '2025-03'
