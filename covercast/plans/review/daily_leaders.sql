WITH leaders AS (
    SELECT run, visit_date, first(air_store_id ORDER BY visitors DESC, air_store_id) AS air_store_id
    FROM forecasts GROUP BY run, visit_date
)
SELECT run, air_store_id, count(*) AS days_led, min(visit_date) AS first_date, all_leaders
FROM leaders
JOIN (
    SELECT run, string_agg(DISTINCT air_store_id, ',' ORDER BY air_store_id) AS all_leaders
    FROM leaders GROUP BY run
) USING (run)
GROUP BY ALL
