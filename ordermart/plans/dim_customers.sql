-- Each customer's latest cleaned profile.
SELECT DISTINCT ON (customer_id) customer_id, customer_name, email, country, created_ts
FROM cleaned_profiles
ORDER BY created_ts DESC NULLS LAST, customer_name DESC NULLS LAST, email DESC, country DESC
