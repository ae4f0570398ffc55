SELECT visit_date, CASE WHEN holiday_flg = 1 THEN 'holiday' ELSE 'weekend' END AS day_kind
FROM (
    SELECT unnest(generate_series(min(visit_date), max(visit_date), INTERVAL 1 DAY))::DATE
           AS visit_date
    FROM forecasts WHERE run = 'b'
)
LEFT JOIN date_info ON calendar_date = visit_date
WHERE holiday_flg = 1 OR isodow(visit_date) >= 6
