-- Every profile version, cleaned, with the load it came in.
SELECT customer_id,
       customer_name,
       CASE WHEN email LIKE '%@%' THEN email ELSE 'Unknown' END AS email,
       coalesce(market, 'Unknown') AS country,
       created_ts,
       country AS raw_country,
       1 + (loaded_at >= '2025-01-01')::INT + (loaded_at >= '2025-07-01')::INT AS load_no
FROM raw_customer_profile
LEFT JOIN (VALUES ('taiwan', 'Taiwan'), ('tw', 'Taiwan'), ('japan', 'Japan'), ('jp', 'Japan'),
                  ('united states', 'United States'), ('us', 'United States'),
                  ('usa', 'United States')) AS aliases(spelling, market)
       ON spelling = lower(country)
