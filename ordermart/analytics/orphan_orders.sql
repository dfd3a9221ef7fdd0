-- The customer ids whose orders match no profile.
SELECT orphans.*,
       (SELECT min(customer_id) FROM dim_customers
        WHERE upper(trim(customer_id, ' ')) = upper(trim(orphans.customer_id, ' ')))
           AS likely_customer_id
FROM (
    SELECT customer_id, count(*) AS n_rows, round(sum(money), 2)::DOUBLE AS total_amount,
           min(order_date) AS first_order, max(order_date) AS last_order
    FROM enriched_orders
    WHERE country IS NULL
    GROUP BY customer_id
) AS orphans
