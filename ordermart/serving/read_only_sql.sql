-- The orders of 2025 above their region's monthly average, by country and status.
SELECT orders.country, status, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       round(sum(money), 2)::DOUBLE AS total_amount
FROM enriched_orders AS orders
JOIN sem_regional_monthly_aov AS regional
  ON regional.country = orders.country AND order_month = month_start
WHERE year(order_date) = 2025 AND amount > aov
GROUP BY ALL
