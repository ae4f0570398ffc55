SELECT air_store_id, visit_date, position, role,
       lag(visitors) OVER (PARTITION BY role ORDER BY position) AS previous_visitors, visitors
FROM (
    SELECT *, CASE WHEN position < n * 4 // 5 THEN 'train' ELSE 'test' END AS role FROM timeline
)
QUALIFY previous_visitors IS NOT NULL
