SELECT run, count(actual) AS pairs, count(forecast) - count(actual) AS unscored,
       sqrt(avg(squared_error)) AS rmse, sqrt(avg(squared_log_error)) AS rmsle,
       max(actual) - max(forecast) FILTER (actual IS NOT NULL) AS peak_gap
FROM (VALUES ('a'), ('b')) AS runs(run) LEFT JOIN scored USING (run)
GROUP BY ALL
