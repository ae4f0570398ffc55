WITH days AS (
    SELECT 'history' AS side, air_store_id, visit_date, visitors, dow FROM timeline
    UNION ALL SELECT 'horizon', air_store_id, visit_date, NULL, dow FROM requests
),
stores AS (
    SELECT air_store_id, latitude, longitude,
           CASE WHEN air_genre_name IS NOT NULL
                THEN dense_rank() OVER (ORDER BY air_genre_name NULLS LAST) - 1 END AS genre_code,
           CASE WHEN air_area_name IS NOT NULL
                THEN dense_rank() OVER (ORDER BY air_area_name NULLS LAST) - 1 END AS area_code
    FROM air_stores SEMI JOIN requests USING (air_store_id)
),
profile AS (FROM weekday_statistics SEMI JOIN requests USING (air_store_id))
SELECT side, air_store_id, visit_date, visitors, dow,
       year(visit_date)::INTEGER AS year, month(visit_date)::INTEGER AS month,
       coalesce(min_visitors, -1) AS min_visitors, coalesce(mean_visitors, -1) AS mean_visitors,
       coalesce(median_visitors, -1) AS median_visitors, coalesce(max_visitors, -1) AS max_visitors,
       coalesce(count_observations, -1) AS count_observations,
       coalesce(genre_code, -1) AS genre_code, coalesce(area_code, -1) AS area_code,
       coalesce(latitude, -1) AS latitude, coalesce(longitude, -1) AS longitude,
       coalesce(air.lead_days, -1) AS air_lead_days, coalesce(air.reserved, -1) AS air_reserved,
       coalesce(hpg.lead_days, -1) AS hpg_lead_days, coalesce(hpg.reserved, -1) AS hpg_reserved,
       coalesce(holiday_flg, -1) AS holiday_flg
FROM days
LEFT JOIN profile USING (air_store_id, dow)
LEFT JOIN stores USING (air_store_id)
LEFT JOIN (FROM booking_totals WHERE source = 'air') air USING (air_store_id, visit_date)
LEFT JOIN (FROM booking_totals WHERE source = 'hpg') hpg USING (air_store_id, visit_date)
LEFT JOIN date_info ON calendar_date = visit_date
