-- The customers with the sample names, over all months.
SELECT *
FROM customer_summary_all_time
WHERE customer_name IN ('Velmorin Tarskel', 'Ondrith Quellavo')
