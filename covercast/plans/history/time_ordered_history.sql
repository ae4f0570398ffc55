SELECT position, air_store_id, visit_date, visitors FROM timeline
