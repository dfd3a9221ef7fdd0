-- Every change of a cleaned profile, with its period of validity.
SELECT customer_id, (row_number() OVER in_time)::INT AS version_no, customer_name, email, country,
       created_ts AS valid_from, lead(created_ts) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    FROM (
        SELECT DISTINCT ON (customer_id, created_ts) *
        FROM cleaned_profiles
        WHERE customer_id IS NOT NULL AND created_ts IS NOT NULL
        ORDER BY customer_name DESC NULLS LAST, email DESC, country DESC
    )
    QUALIFY lag((customer_name, email, country)) OVER (PARTITION BY customer_id ORDER BY created_ts)
            IS DISTINCT FROM (customer_name, email, country)
)
WINDOW in_time AS (PARTITION BY customer_id ORDER BY created_ts)
