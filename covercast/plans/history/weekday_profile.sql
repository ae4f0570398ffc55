SELECT *
FROM (
    SELECT air_store_id, unnest(range(7))::INTEGER AS dow
    FROM (SELECT DISTINCT air_store_id FROM requests)
)
LEFT JOIN weekday_statistics USING (air_store_id, dow)
