-- Each customer's unbroken monthly spending in 2024 and 2025.
WITH months AS (
    SELECT customer_id, date_trunc('month', order_date)::TIMESTAMP AS month,
           count(order_id) AS n, sum(money) AS money
    FROM valid_orders
    WHERE customer_id IS NOT NULL AND year(order_date) IN (2024, 2025)
    GROUP BY ALL
), calendar AS (
    SELECT customer_id,
           unnest(generate_series(min(month), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS month
    FROM months
    GROUP BY customer_id
)
SELECT customer_id, strftime(month, '%Y-%m') AS order_month, coalesce(n, 0) AS order_count,
       coalesce(money, 0)::VARCHAR::DOUBLE AS month_amount,
       (sum(money) OVER in_time)::VARCHAR::DOUBLE AS running_amount,
       coalesce(sum(money) OVER (in_time ROWS 2 PRECEDING), 0)::VARCHAR::DOUBLE AS trailing_amount
FROM calendar
LEFT JOIN months USING (customer_id, month)
WINDOW in_time AS (PARTITION BY customer_id ORDER BY month)
