SELECT run, floor(actual / 5)::BIGINT AS actual_bin, floor(forecast / 5)::BIGINT AS forecast_bin,
       count(*) AS pairs, avg(actual) AS mean_actual, avg(forecast) AS mean_forecast
FROM scored WHERE actual IS NOT NULL GROUP BY ALL
