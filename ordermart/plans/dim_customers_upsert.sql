-- The dimension, compared with what it was before the last load.
SELECT latest.*,
       CASE WHEN earlier.load_no IS NULL THEN 'inserted'
            WHEN (earlier.customer_name, earlier.email, earlier.country, earlier.created_ts)
                 IS NOT DISTINCT FROM
                 (latest.customer_name, latest.email, latest.country, latest.created_ts)
                THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM dim_customers AS latest
LEFT JOIN (
    SELECT DISTINCT ON (customer_id) *
    FROM cleaned_profiles
    WHERE load_no < 3
    ORDER BY created_ts DESC NULLS LAST, customer_name DESC NULLS LAST, email DESC, country DESC
) AS earlier ON earlier.customer_id IS NOT DISTINCT FROM latest.customer_id
