SELECT fold, air_store_id, visit_date, visitors, role FROM folds
