SELECT air_store_id, count(*) AS days,
       sqrt(avg(a.squared_error)) AS rmse_a, sqrt(avg(b.squared_error)) AS rmse_b,
       sqrt(avg(a.squared_log_error)) AS rmsle_a, sqrt(avg(b.squared_log_error)) AS rmsle_b
FROM scored a JOIN scored b USING (air_store_id, visit_date)
WHERE a.run = 'a' AND b.run = 'b' AND a.actual IS NOT NULL
GROUP BY ALL
