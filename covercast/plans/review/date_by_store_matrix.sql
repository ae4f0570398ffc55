SELECT run, visit_date, air_store_id,
       dense_rank() OVER (PARTITION BY run ORDER BY visit_date) - 1 AS row_index,
       dense_rank() OVER (PARTITION BY run ORDER BY air_store_id) - 1 AS column_index,
       visitors
FROM (SELECT DISTINCT run, visit_date FROM forecasts)
JOIN (SELECT DISTINCT run, air_store_id FROM forecasts) USING (run)
LEFT JOIN forecasts USING (run, visit_date, air_store_id)
