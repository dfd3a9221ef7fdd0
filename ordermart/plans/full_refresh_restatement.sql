-- Revenue whose stored country is no longer the customer's.
SELECT strftime(order_date, '%Y-%m') AS order_month,
       stream_enrich.country AS stored_country,
       dim_customers.country AS current_country,
       count(*) AS n_rows,
       count(DISTINCT customer_id) AS n_customers,
       round(sum(amount::VARCHAR::DECIMAL(30, 12)), 2)::DOUBLE AS moved_amount
FROM stream_enrich
LEFT JOIN dim_customers USING (customer_id)
WHERE stored_country IS DISTINCT FROM current_country
GROUP BY ALL
