SELECT air_store_id, visit_date, visitors, ln(1 + visitors) AS log_visitors,
       air_genre_name, prefecture, latitude, longitude, dow, holiday_flg,
       (dow >= 5)::INTEGER AS weekend_flg,
       (dow >= 5 OR holiday_flg = 1)::INTEGER AS not_workday_flg,
       ((dow >= 5) <> (holiday_flg = 1))::INTEGER AS one_flag_only
FROM timeline
JOIN air_stores USING (air_store_id)
JOIN date_info ON calendar_date = visit_date
