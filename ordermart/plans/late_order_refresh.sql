-- The regional table beside what it held before the last load.
SELECT latest.*, previous_count, previous_amount, previous_aov,
       CASE WHEN previous_count IS NULL THEN 'new'
            WHEN (previous_count, previous_amount) = (total_order_count, total_order_amount)
                THEN 'unchanged'
            ELSE 'restated' END AS change_kind
FROM sem_regional_monthly_aov AS latest
LEFT JOIN (
    SELECT country, month_start,
           count(order_id) AS previous_count,
           round(sum(money), 2)::DOUBLE AS previous_amount,
           floor(200 * sum(money) + count(order_id))::BIGINT // nullif(2 * count(order_id), 0) / 100
               AS previous_aov
    FROM enriched_orders
    WHERE load_no < 3
    GROUP BY ALL
) AS previous ON previous.country IS NOT DISTINCT FROM latest.country
             AND month_start IS NOT DISTINCT FROM order_month
