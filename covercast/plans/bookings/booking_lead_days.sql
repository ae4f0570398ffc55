SELECT source, air_store_id, visit_date, reserve_datetime::DATE AS reserve_date, lead_days,
       reserve_visitors
FROM linked_bookings
