SELECT air_store_id, visit_date, visitors, received_at,
       CASE WHEN first_count IS NULL THEN 'inserted'
            WHEN first_count <> visitors THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM corrected
