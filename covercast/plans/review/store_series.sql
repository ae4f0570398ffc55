WITH of_run AS (FROM forecasts WHERE run = 'b'),
picked AS (
    SELECT air_store_id FROM (SELECT DISTINCT air_store_id FROM of_run)
    QUALIFY row_number() OVER (ORDER BY air_store_id) - 1
        IN (0, count(*) OVER () // 2, count(*) OVER () - 1)
),
cells AS (
    SELECT unnest((SELECT list(air_store_id) FROM picked)) AS air_store_id, visit_date
    FROM (SELECT DISTINCT visit_date FROM of_run)
)
SELECT air_store_id, visit_date, visitors, day_kind
FROM cells LEFT JOIN of_run USING (air_store_id, visit_date) JOIN day_kinds USING (visit_date)
