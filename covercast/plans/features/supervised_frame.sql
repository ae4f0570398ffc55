SELECT air_store_id, visit_date,
       lag(dow) OVER series AS dow_prev, lag(visitors) OVER series AS visitors_prev,
       dow AS dow_now, visitors AS visitors_now,
       lead(dow) OVER series AS dow_next, lead(visitors) OVER series AS visitors_next
FROM (SELECT DISTINCT *, (isodow(visit_date) - 1)::INTEGER AS dow FROM air_visit_data)
WINDOW series AS (PARTITION BY air_store_id ORDER BY visit_date)
QUALIFY visitors_prev >= 0 AND visitors_now >= 0 AND visitors_next >= 0
