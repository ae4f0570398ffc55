SELECT dow, dayname(visit_date) AS day_name, count(*) AS observations,
       avg(visitors) AS mean_visitors
FROM timeline GROUP BY ALL
