WITH days AS (
    SELECT 'history' AS side, air_store_id, visit_date, visitors FROM trimmed
    UNION ALL SELECT 'horizon', air_store_id, visit_date, NULL FROM requests
),
air_codes AS (
    SELECT air_store_id, row_number() OVER (ORDER BY air_store_id) - 1 AS store_code,
           CASE WHEN air_genre_name IS NOT NULL
                THEN dense_rank() OVER (ORDER BY air_genre_name NULLS LAST) - 1
           END AS air_genre_code,
           CASE WHEN air_area_name IS NOT NULL
                THEN dense_rank() OVER (ORDER BY air_area_name NULLS LAST) - 1
           END AS air_area_code,
           latitude AS air_latitude, longitude AS air_longitude
    FROM air_stores
),
hpg_codes AS (
    SELECT air_store_id, dense_rank() OVER (ORDER BY hpg_genre_name) - 1 AS hpg_genre_code,
           dense_rank() OVER (ORDER BY hpg_area_name) - 1 AS hpg_area_code,
           latitude AS hpg_latitude, longitude AS hpg_longitude
    FROM hpg_store_info JOIN store_id_relation USING (hpg_store_id)
    WHERE hpg_genre_name IS NOT NULL AND hpg_area_name IS NOT NULL
      AND NOT isnan(latitude) AND NOT isnan(longitude)
),
features AS (
    SELECT days.*, (isodow(visit_date) - 1)::INTEGER AS dow,
           air_codes.* EXCLUDE (air_store_id), hpg_codes.* EXCLUDE (air_store_id),
           air.reserve_visitors AS air_size,
           year(air.reserve_datetime)::INTEGER AS air_made_year,
           month(air.reserve_datetime)::INTEGER AS air_made_month,
           dayofyear(air.reserve_datetime)::INTEGER AS air_made_doy,
           (isodow(air.reserve_datetime) - 1)::INTEGER AS air_made_dow,
           hour(air.reserve_datetime)::INTEGER AS air_made_hour,
           year(air.visit_datetime)::INTEGER AS air_visit_year,
           month(air.visit_datetime)::INTEGER AS air_visit_month,
           dayofyear(air.visit_datetime)::INTEGER AS air_visit_doy,
           (isodow(air.visit_datetime) - 1)::INTEGER AS air_visit_dow,
           hour(air.visit_datetime)::INTEGER AS air_visit_hour,
           hpg.reserve_visitors AS hpg_size,
           year(hpg.reserve_datetime)::INTEGER AS hpg_made_year,
           month(hpg.reserve_datetime)::INTEGER AS hpg_made_month,
           dayofyear(hpg.reserve_datetime)::INTEGER AS hpg_made_doy,
           (isodow(hpg.reserve_datetime) - 1)::INTEGER AS hpg_made_dow,
           hour(hpg.reserve_datetime)::INTEGER AS hpg_made_hour,
           year(hpg.visit_datetime)::INTEGER AS hpg_visit_year,
           month(hpg.visit_datetime)::INTEGER AS hpg_visit_month,
           dayofyear(hpg.visit_datetime)::INTEGER AS hpg_visit_doy,
           (isodow(hpg.visit_datetime) - 1)::INTEGER AS hpg_visit_dow,
           hour(hpg.visit_datetime)::INTEGER AS hpg_visit_hour,
           weekofyear(hpg.visit_datetime)::INTEGER AS hpg_visit_week
    FROM days
    LEFT JOIN air_codes USING (air_store_id)
    LEFT JOIN hpg_codes USING (air_store_id)
    LEFT JOIN (FROM latest_bookings WHERE source = 'air') air USING (air_store_id, visit_date)
    LEFT JOIN (FROM latest_bookings WHERE source = 'hpg') hpg USING (air_store_id, visit_date)
)
SELECT side, air_store_id, visit_date, visitors,
       coalesce(COLUMNS(* EXCLUDE (side, air_store_id, visit_date, visitors)), -1)
FROM features
