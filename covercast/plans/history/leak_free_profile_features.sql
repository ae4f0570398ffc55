WITH sides AS (
    SELECT *, CASE WHEN position < floor(n * 0.7::DOUBLE) THEN 'train' ELSE 'validation' END AS role
    FROM timeline
),
fitted AS (
    SELECT air_store_id, dow, min(visitors) AS low, avg(visitors) AS mean,
           quantile_cont(visitors, 0.5) AS middle, max(visitors) AS high, count(*) AS days
    FROM sides WHERE role = 'train' GROUP BY ALL
)
SELECT air_store_id, visit_date, role, visitors, dow,
       coalesce(low, -1) AS min_visitors, coalesce(mean, -1) AS mean_visitors,
       coalesce(middle, -1) AS median_visitors, coalesce(high, -1) AS max_visitors,
       coalesce(days, -1) AS count_observations
FROM sides LEFT JOIN fitted USING (air_store_id, dow)
