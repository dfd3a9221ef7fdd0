-- Regional revenue over that of earlier months and of all regions.
SELECT now.country, strftime(now.order_month, '%Y-%m') AS order_month, now.total_order_amount,
       now.aov,
       now.total_order_amount / nullif(month_ago.total_order_amount, 0) AS month_ratio,
       now.total_order_amount / nullif(year_ago.total_order_amount, 0) AS year_ratio,
       now.total_order_amount
           / nullif(sum(now.total_order_amount) OVER (PARTITION BY now.order_month), 0)
           AS revenue_share
FROM sem_regional_monthly_aov AS now
LEFT JOIN sem_regional_monthly_aov AS month_ago
       ON month_ago.country IS NOT DISTINCT FROM now.country
      AND month_ago.order_month = now.order_month - INTERVAL 1 MONTH
LEFT JOIN sem_regional_monthly_aov AS year_ago
       ON year_ago.country IS NOT DISTINCT FROM now.country
      AND year_ago.order_month = now.order_month - INTERVAL 1 YEAR
WHERE now.order_month IS NOT NULL
