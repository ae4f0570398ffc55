SELECT run, air_genre_name, day_kind, count(*) AS pairs,
       avg(actual) AS mean_actual, avg(forecast) AS mean_forecast,
       sqrt(avg(squared_error)) AS rmse, sqrt(avg(squared_log_error)) AS rmsle
FROM scored JOIN day_kinds USING (visit_date) LEFT JOIN air_store_info USING (air_store_id)
WHERE actual IS NOT NULL
GROUP BY ALL
