SELECT dow::INTEGER AS dow,
       count(*) FILTER (holiday_flg = 1) AS holiday_observations,
       count(*) FILTER (holiday_flg <> 1) AS ordinary_observations,
       avg(visitors) FILTER (holiday_flg = 1) AS holiday_mean,
       avg(visitors) FILTER (holiday_flg <> 1) AS ordinary_mean
FROM range(7) AS weekdays(dow)
LEFT JOIN (SELECT * FROM timeline JOIN date_info ON calendar_date = visit_date) USING (dow)
GROUP BY ALL
