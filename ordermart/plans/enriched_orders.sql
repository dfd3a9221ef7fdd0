-- The valid orders with their month and their customer's latest attributes.
SELECT valid_orders.*, customer_name, email, country,
       date_trunc('month', order_date)::TIMESTAMP AS month_start,
       strftime(order_date, '%Y-%m') AS month_label
FROM valid_orders
LEFT JOIN dim_customers USING (customer_id)
