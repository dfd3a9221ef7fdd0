-- The ten biggest customers of each country and month.
SELECT country, order_month,
       (row_number() OVER (region ORDER BY round(money, 2) DESC, customer_id))::INT AS place,
       customer_id, customer_name, round(money, 2)::DOUBLE AS total_order_amount,
       money::DOUBLE / (sum(money) OVER region)::DOUBLE AS revenue_share
FROM (
    SELECT country, month_label AS order_month, customer_id, customer_name, sum(money) AS money
    FROM enriched_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
WINDOW region AS (PARTITION BY country, order_month)
QUALIFY place <= 10
