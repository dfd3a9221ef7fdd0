-- Monthly customer totals, with the last load that added to each.
SELECT month_start AS order_month, country, customer_id, customer_name,
       count(order_id) AS total_order_count,
       sum(money)::VARCHAR::DOUBLE AS total_order_amount,
       max(load_no) AS last_load
FROM enriched_orders
GROUP BY ALL
