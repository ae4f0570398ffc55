SELECT source, air_store_id, visit_date, bookings, lead_days, reserved FROM booking_totals
