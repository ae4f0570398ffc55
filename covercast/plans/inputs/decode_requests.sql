SELECT id, visit_date IS NOT NULL AS well_formed, air_store_id, visit_date,
       (isodow(visit_date) - 1)::INTEGER AS dow,
       year(visit_date)::INTEGER AS year, month(visit_date)::INTEGER AS month,
       day_of_week, holiday_flg
FROM decoded LEFT JOIN date_info ON calendar_date = visit_date
WHERE run = 'requests'
