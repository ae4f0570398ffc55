SELECT visit_date, count(a) AS stores_a, count(b) AS stores_b, avg(a) AS mean_a, avg(b) AS mean_b,
       stddev_samp(a) AS stddev_a, stddev_samp(b) AS stddev_b,
       max(a) - min(a) AS range_a, max(b) - min(b) AS range_b,
       count(a - b) AS shared_stores, avg(abs(a - b)) AS mean_abs_difference
FROM (SELECT air_store_id, visit_date, visitors AS a FROM forecasts WHERE run = 'a')
FULL JOIN (SELECT air_store_id, visit_date, visitors AS b FROM forecasts WHERE run = 'b')
     USING (air_store_id, visit_date)
GROUP BY ALL
