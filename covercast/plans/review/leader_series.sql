SELECT run, air_store_id, visit_date, visitors, day_kind
FROM forecasts JOIN day_kinds USING (visit_date)
WHERE air_store_id IN (
    SELECT first(air_store_id ORDER BY visitors DESC, air_store_id)
    FROM forecasts WHERE run = 'a' GROUP BY visit_date
)
