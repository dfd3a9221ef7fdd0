-- Four results stacked by column name.
SELECT 1 AS result_no, * FROM customer_summary_all_time
UNION ALL BY NAME
SELECT 2 AS result_no, * FROM regional_aov
UNION ALL BY NAME
SELECT 3 AS result_no, * REPLACE (strftime(order_month, '%Y-%m-%d %H:%M:%S') AS order_month)
FROM sem_regional_monthly_aov
UNION ALL BY NAME
SELECT 4 AS result_no, * FROM regional_aov
