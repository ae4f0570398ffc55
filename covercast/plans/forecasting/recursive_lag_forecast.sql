WITH deviations AS (
    SELECT *, avg(ln(1 + visitors)) OVER (PARTITION BY air_store_id) AS m,
           ln(1 + visitors) - m AS later,
           ln(1 + lag(visitors) OVER (PARTITION BY air_store_id ORDER BY visit_date)) - m AS earlier
    FROM observations
),
models AS (
    SELECT air_store_id, any_value(m) AS m, max(visit_date) AS last_date,
           arg_max(later, visit_date) AS last_deviation,
           CASE WHEN count(DISTINCT visitors) = 1 THEN 0
                ELSE least(1, greatest(0, sum(earlier * later) / sum(earlier * earlier)))
           END AS slope
    FROM deviations GROUP BY air_store_id
)
SELECT id, slope, (visit_date - last_date)::INTEGER AS days_ahead,
       CASE WHEN days_ahead >= 1
            THEN exp(m + last_deviation * pow(slope, days_ahead)) - 1 END AS visitors
FROM requests LEFT JOIN models USING (air_store_id)
