SELECT air_store_id, visit_date, visitors,
       air.reserve_datetime AS air_made_at, air.visit_datetime AS air_visit_at,
       air.reserve_visitors AS air_size,
       hpg.reserve_datetime AS hpg_made_at, hpg.visit_datetime AS hpg_visit_at,
       hpg.reserve_visitors AS hpg_size
FROM observations
LEFT JOIN (FROM latest_bookings WHERE source = 'air') air USING (air_store_id, visit_date)
LEFT JOIN (FROM latest_bookings WHERE source = 'hpg') hpg USING (air_store_id, visit_date)
