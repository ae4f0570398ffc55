WITH names AS (
    SELECT unnest(['visitors', 'dow', 'latitude', 'longitude',
                   'holiday_flg', 'weekend_flg', 'not_workday_flg']) AS name,
           unnest(range(7)) AS place
),
days AS (
    SELECT [ln(1 + visitors), isodow(visit_date) - 1, latitude, longitude, holiday_flg,
            (isodow(visit_date) >= 6)::INTEGER,
            (isodow(visit_date) >= 6 OR holiday_flg = 1)::INTEGER] AS variables,
           unnest(range(49)) AS cell
    FROM trimmed
    JOIN air_store_info USING (air_store_id)
    JOIN date_info ON calendar_date = visit_date
),
found AS (
    SELECT cell, count(*) AS pairs,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM (SELECT cell, variables[cell // 7 + 1] AS x, variables[cell % 7 + 1] AS y FROM days)
    WHERE isfinite(x) AND isfinite(y)
    GROUP BY cell
)
SELECT a.name AS col_a, b.name AS col_b, coalesce(pairs, 0) AS pairs, r
FROM range(49) AS cells(cell)
JOIN names a ON a.place = cell // 7
JOIN names b ON b.place = cell % 7
LEFT JOIN found USING (cell)
