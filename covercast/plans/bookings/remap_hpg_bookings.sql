SELECT air_store_id, visit_datetime, reserve_datetime, reserve_visitors
FROM hpg_reserve JOIN store_id_relation USING (hpg_store_id)
WHERE visit_datetime IS NOT NULL AND reserve_datetime IS NOT NULL AND reserve_visitors IS NOT NULL
