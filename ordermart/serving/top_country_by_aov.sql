-- The country with the most published revenue per order.
SELECT country, n AS total_order_count, revenue::VARCHAR::DOUBLE AS total_order_amount,
       floor(200 * revenue + n)::BIGINT // nullif(2 * n, 0) / 100 AS aov
FROM (
    SELECT country, sum(total_order_count)::BIGINT AS n,
           sum(total_order_amount::VARCHAR::DECIMAL(30, 12)) AS revenue
    FROM sem_regional_monthly_aov
    GROUP BY country
)
WHERE country IS NOT NULL AND n > 0
ORDER BY aov DESC, country
LIMIT 1
