-- The spellings that end up as Unknown, with their customers and revenue.
SELECT raw_country, sum(n)::BIGINT AS n_rows, count(spellings.customer_id) AS n_customers,
       count(latest.customer_id) AS n_still_unknown,
       round(coalesce(sum(spend), 0), 2)::DOUBLE AS unknown_amount
FROM (
    SELECT raw_country, customer_id, count(*) AS n
    FROM cleaned_profiles
    WHERE country = 'Unknown'
    GROUP BY ALL
) AS spellings
LEFT JOIN dim_customers AS latest
       ON latest.customer_id = spellings.customer_id AND latest.country = 'Unknown'
LEFT JOIN (SELECT customer_id, sum(money) AS spend FROM valid_orders GROUP BY ALL) AS buyers
       ON buyers.customer_id = latest.customer_id
GROUP BY raw_country
