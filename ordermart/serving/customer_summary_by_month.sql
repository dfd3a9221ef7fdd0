-- The sample customers in the sample months.
SELECT *
FROM customer_month_totals
WHERE (customer_id IN ('C001', 'C005') OR customer_name = 'Ondrith Quellavo')
  AND order_month IN ('2025-01', '2025-02')
