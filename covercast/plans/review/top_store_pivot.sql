WITH chosen AS (
    SELECT list(air_store_id ORDER BY peak DESC, air_store_id)[:5] AS store_ids
    FROM (SELECT air_store_id, max(visitors) AS peak FROM forecasts WHERE run = 'b' GROUP BY ALL)
)
SELECT visit_date,
       max(visitors) FILTER (air_store_id = store_ids[1]) AS store_1,
       max(visitors) FILTER (air_store_id = store_ids[2]) AS store_2,
       max(visitors) FILTER (air_store_id = store_ids[3]) AS store_3,
       max(visitors) FILTER (air_store_id = store_ids[4]) AS store_4,
       max(visitors) FILTER (air_store_id = store_ids[5]) AS store_5,
       store_ids
FROM (SELECT *, (SELECT store_ids FROM chosen) AS store_ids FROM forecasts WHERE run = 'b')
GROUP BY ALL
