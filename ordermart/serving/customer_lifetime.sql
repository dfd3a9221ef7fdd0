-- The sample customer over all months.
SELECT *
FROM customer_summary_all_time
WHERE customer_id = 'C001'
