-- Faulty raw orders per day of loading.
SELECT load_date, rows_read, rows_read - count(amount) AS rows_dropped,
       rows_dropped / rows_read AS drop_rate,
       count(amount) - count(order_date) AS rows_undated,
       count(amount) - count(order_id) AS rows_without_id,
       count(*) FILTER (order_date < load_date - 7) AS rows_late
FROM (
    SELECT loaded_at::DATE AS load_date, count(*) AS rows_read
    FROM raw_order_transactions
    GROUP BY ALL
)
LEFT JOIN valid_orders ON loaded_at::DATE = load_date
GROUP BY load_date, rows_read
