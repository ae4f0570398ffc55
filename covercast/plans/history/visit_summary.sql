SELECT totals.*, q1, q3, q3 - q1 AS iqr, lower_fence, upper_fence
FROM (
    SELECT count(*) AS observations, count(DISTINCT air_store_id) AS stores,
           min(visit_date) AS first_date, max(visit_date) AS last_date,
           min(visitors) AS min_visitors, avg(visitors) AS mean_visitors,
           max(visitors) AS max_visitors
    FROM observations
) totals
POSITIONAL JOIN fences
