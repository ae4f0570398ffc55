SELECT air_store_id, visit_date, visitors, run, lag(visitors) OVER published AS replaced_visitors
FROM forecasts
WINDOW published AS (PARTITION BY air_store_id, visit_date ORDER BY run)
QUALIFY lead(run) OVER published IS NULL
