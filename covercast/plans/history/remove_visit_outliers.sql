SELECT air_store_id, visit_date, visitors FROM trimmed
