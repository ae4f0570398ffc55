SELECT visit_date, max(id) AS max_id, max(air_store_id) AS max_store_id,
       max(visitors) AS max_visitors
FROM forecasts WHERE run = 'a' GROUP BY ALL
