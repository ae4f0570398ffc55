SELECT air_store_id, visit_date, lag(visit_date) OVER series AS prev_date,
       lag(dow) OVER series AS prev_dow,
       year(prev_date)::INTEGER AS prev_year, month(prev_date)::INTEGER AS prev_month,
       coalesce(lag(reserved) OVER series, -1) AS prev_reserved,
       ln(1 + lag(visitors) OVER series) AS prev_target, ln(1 + visitors) AS target
FROM timeline
LEFT JOIN (FROM booking_totals WHERE source = 'air') USING (air_store_id, visit_date)
WINDOW series AS (PARTITION BY air_store_id ORDER BY visit_date)
QUALIFY prev_date IS NOT NULL
