-- Buyers and revenue by month of first order and months since.
SELECT strftime(first_order, '%Y-%m') AS cohort_month,
       date_diff('month', first_order, order_date)::INT AS months_since,
       any_value(size) AS cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention,
       round(sum(money), 2)::DOUBLE AS total_amount
FROM valid_orders
JOIN (
    SELECT customer_id, min(order_date) AS first_order,
           count(*) OVER (PARTITION BY date_trunc('month', min(order_date))) AS size
    FROM valid_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
) USING (customer_id)
WHERE order_date IS NOT NULL
GROUP BY 1, 2
