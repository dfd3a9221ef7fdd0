-- Every declared metric along every declared dimension.
SELECT cells.model_table, dimension.key AS dimension_name, dimension.value AS dimension_value,
       metric.key AS metric_name, metrics.aggregation,
       CASE metrics.aggregation WHEN 'sum' THEN fsum(metric.value) ELSE favg(metric.value) END
           AS metric_value
FROM (
    SELECT 'sem_customer_transaction_summary' AS model_table,
           MAP {'customer_id': customer_id, 'customer_name': customer_name, 'country': country,
                'order_month': strftime(order_month, '%Y-%m')} AS labels,
           MAP {'total_order_count': total_order_count, 'total_order_amount': total_order_amount,
                'avg_order_value': avg_order_value} AS numbers
    FROM sem_customer_transaction_summary
    UNION ALL
    SELECT 'sem_regional_monthly_aov',
           MAP {'country': country, 'order_month': strftime(order_month, '%Y-%m')},
           MAP {'total_order_count': total_order_count, 'total_order_amount': total_order_amount,
                'aov': aov}
    FROM sem_regional_monthly_aov
) AS cells,
unnest(map_entries(labels)) AS d(dimension),
unnest(map_entries(numbers)) AS m(metric),
semantic_fields AS dimensions,
semantic_fields AS metrics
WHERE dimensions.model_table = cells.model_table AND dimensions.field_name = dimension.key
  AND dimensions.field_role = 'dimension'
  AND metrics.model_table = cells.model_table AND metrics.field_name = metric.key
  AND metrics.field_role = 'metric' AND metrics.aggregation IN ('sum', 'avg')
GROUP BY 1, 2, 3, 4, 5
