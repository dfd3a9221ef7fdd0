-- What each of three loads, and an idle fourth refresh, adds to the wide table.
SELECT refresh_no, rows_read, rows_read - rows_appended AS rows_dropped, rows_appended,
       rows_unmatched, total_rows, total_amount
FROM (VALUES (1), (2), (3), (4)) AS refreshes(refresh_no),
LATERAL (
    SELECT count(*) AS rows_read
    FROM raw_order_transactions
    WHERE 1 + (loaded_at >= '2025-01-01')::INT + (loaded_at >= '2025-07-01')::INT = refresh_no
),
LATERAL (
    SELECT count(*) FILTER (load_no = refresh_no) AS rows_appended,
           count(*) FILTER (load_no = refresh_no AND country IS NULL) AS rows_unmatched,
           count(*) AS total_rows,
           coalesce(sum(money), 0)::VARCHAR::DOUBLE AS total_amount
    FROM enriched_orders
    WHERE load_no <= refresh_no
)
