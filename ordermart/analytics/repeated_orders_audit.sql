-- The order ids with more than one valid record.
SELECT order_id, count(*) AS n_rows,
       count(DISTINCT (customer_id, amount, status, order_date)) AS n_variants,
       round(sum(money), 2)::DOUBLE AS counted_amount,
       round(sum(money) - max(money), 2)::DOUBLE AS excess_amount
FROM valid_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
