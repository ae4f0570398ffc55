SELECT air_store_id, visit_date,
       lag(visitors, 3) OVER series AS lag_3, lag(visitors, 2) OVER series AS lag_2,
       lag(visitors, 1) OVER series AS lag_1, visitors,
       lead(visitors, 1) OVER series AS lead_1, lead(visitors, 2) OVER series AS lead_2
FROM observations
WINDOW series AS (PARTITION BY air_store_id ORDER BY visit_date)
