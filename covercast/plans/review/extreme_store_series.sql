WITH numbered AS (
    SELECT *, visit_date - min(visit_date) OVER () AS day_number FROM forecasts WHERE run = 'b'
),
picks AS (
    SELECT 'top' AS pick, first(air_store_id ORDER BY visitors DESC, air_store_id) AS air_store_id
    FROM numbered WHERE day_number = 15
    UNION ALL
    SELECT 'bottom', first(air_store_id ORDER BY visitors, air_store_id)
    FROM numbered WHERE day_number = 4
)
SELECT pick, air_store_id, visit_date, visitors, day_kind
FROM picks JOIN numbered USING (air_store_id) JOIN day_kinds USING (visit_date)
