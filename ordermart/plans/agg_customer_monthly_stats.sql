-- Monthly customer totals.
SELECT * EXCLUDE (last_load)
FROM monthly_stats_merge
