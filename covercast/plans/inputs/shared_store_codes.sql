SELECT table_name, air_store_id, store_code, count(*) AS row_count
FROM (
    SELECT 'air_store_info' AS table_name, air_store_id FROM air_store_info
    UNION ALL SELECT 'air_visit_data', air_store_id FROM air_visit_data
    UNION ALL SELECT source || '_reserve', air_store_id FROM linked_bookings
    UNION ALL SELECT 'hpg_store_info', air_store_id
              FROM hpg_store_info JOIN store_id_relation USING (hpg_store_id)
    UNION ALL SELECT 'sample_submission', air_store_id FROM requests
)
LEFT JOIN (
    SELECT air_store_id, row_number() OVER (ORDER BY air_store_id) - 1 AS store_code
    FROM air_store_info
) USING (air_store_id)
GROUP BY ALL
