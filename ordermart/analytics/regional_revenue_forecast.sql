-- Each country's revenue line over 21 months, carried three months on.
WITH series AS (
    SELECT countries.country, x, TIMESTAMP '2024-01-01' + to_months(x::INT) AS month,
           coalesce(total_order_amount, 0) AS revenue
    FROM (
        SELECT DISTINCT country, unnest(range(24)) AS x
        FROM sem_regional_monthly_aov
        WHERE country IS NOT NULL AND order_month BETWEEN '2024-01-01' AND '2025-09-01'
    ) AS countries
    LEFT JOIN sem_regional_monthly_aov AS regional
           ON regional.country = countries.country
          AND order_month = TIMESTAMP '2024-01-01' + to_months(x::INT)
)
SELECT country, strftime(month, '%Y-%m') AS order_month,
       intercept + slope * x AS forecast_amount, slope AS monthly_slope, revenue AS actual_amount
FROM series
JOIN (
    SELECT country, regr_intercept(revenue, x) AS intercept, regr_slope(revenue, x) AS slope
    FROM series
    WHERE x <= 20
    GROUP BY country
) USING (country)
WHERE x > 20
