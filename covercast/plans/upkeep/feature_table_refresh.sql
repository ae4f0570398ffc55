WITH imported AS (FROM ({booking_csv_ingest}) WHERE status = 'ok'),
corrected_visits AS (SELECT air_store_id, visit_date, visitors FROM corrected),
extended_bookings AS (
    FROM all_bookings
    UNION ALL
    SELECT store_id[:3], store_id, visit_datetime, reserve_datetime, reserve_visitors FROM imported
)
FROM (
    WITH air_visit_data AS (FROM corrected_visits),
    air_reserve AS (SELECT store_id AS air_store_id, * FROM extended_bookings WHERE source = 'air'),
    hpg_reserve AS (SELECT store_id AS hpg_store_id, * FROM extended_bookings WHERE source = 'hpg')
    FROM ({store_day_features})
)
