-- The customer metrics by market and month.
SELECT country, order_month, sum(n)::BIGINT AS total_order_count,
       sum(money)::VARCHAR::DOUBLE AS total_order_amount,
       avg(avg_order_value) AS avg_order_value,
       floor(200 * sum(money) + sum(n)::BIGINT)::BIGINT // nullif(2 * sum(n)::BIGINT, 0) / 100
           AS weighted_aov
FROM (
    SELECT *, total_order_count AS n, total_order_amount::VARCHAR::DECIMAL(30, 12) AS money
    FROM sem_customer_transaction_summary
)
WHERE country IN ('Taiwan', 'Japan', 'United States')
GROUP BY country, order_month
