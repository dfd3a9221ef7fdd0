-- Rows, orders and revenue of each published table.
SELECT 'silver' AS layer, 'dim_customers' AS table_name, count(*) AS n_rows,
       NULL::BIGINT AS order_count, NULL::DOUBLE AS order_amount
FROM dim_customers
UNION ALL
SELECT 'silver', 'fct_orders', count(*),
       count(order_id),
       coalesce(sum(amount::VARCHAR::DECIMAL(30, 12)), 0)::VARCHAR::DOUBLE
FROM fct_orders
UNION ALL
SELECT 'silver', 'fct_orders_extended', count(*),
       count(order_id),
       coalesce(sum(amount::VARCHAR::DECIMAL(30, 12)), 0)::VARCHAR::DOUBLE
FROM fct_orders_extended
UNION ALL
SELECT 'golden', 'agg_customer_monthly_stats', count(*),
       coalesce(sum(total_order_count), 0)::BIGINT,
       coalesce(sum(total_order_amount::VARCHAR::DECIMAL(30, 12)), 0)::VARCHAR::DOUBLE
FROM agg_customer_monthly_stats
UNION ALL
SELECT 'diamond', 'sem_customer_transaction_summary', count(*),
       coalesce(sum(total_order_count), 0)::BIGINT,
       coalesce(sum(total_order_amount::VARCHAR::DECIMAL(30, 12)), 0)::VARCHAR::DOUBLE
FROM sem_customer_transaction_summary
UNION ALL
SELECT 'diamond', 'sem_regional_monthly_aov', count(*),
       coalesce(sum(total_order_count), 0)::BIGINT,
       coalesce(sum(total_order_amount::VARCHAR::DECIMAL(30, 12)), 0)::VARCHAR::DOUBLE
FROM sem_regional_monthly_aov
