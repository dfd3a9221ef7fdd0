-- All regional rows, with the average taken from the rounded revenue.
SELECT country, strftime(order_month, '%Y-%m') AS order_month, total_order_count,
       total_order_amount,
       floor(200 * total_order_amount::VARCHAR::DECIMAL(30, 12) + total_order_count)::BIGINT
           // nullif(2 * total_order_count, 0) / 100 AS aov
FROM sem_regional_monthly_aov
