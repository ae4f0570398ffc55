SELECT air_store_id, visit_date, visitors, day_kind
FROM forecasts JOIN day_kinds USING (visit_date)
WHERE run = 'b'
QUALIFY max(visit_date) OVER () - visit_date BETWEEN 1 AND 7
