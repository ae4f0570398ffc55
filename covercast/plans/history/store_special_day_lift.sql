SELECT *, weekend_mean / nullif(workday_mean, 0) AS weekend_lift,
       holiday_mean / nullif(workday_mean, 0) AS holiday_lift
FROM (
    SELECT air_store_id,
           avg(visitors) FILTER (day_kind = 'workday') AS workday_mean,
           avg(visitors) FILTER (day_kind = 'weekend') AS weekend_mean,
           avg(visitors) FILTER (day_kind = 'holiday') AS holiday_mean
    FROM observations JOIN day_kinds USING (visit_date)
    GROUP BY ALL
)
