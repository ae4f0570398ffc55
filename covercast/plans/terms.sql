WITH
-- One valid count per store and day.
observations AS (
    SELECT DISTINCT air_store_id, visit_date, visitors FROM air_visit_data WHERE visitors >= 0
),
-- The observations with their weekday, their position in time, and how many there are.
timeline AS (
    SELECT *,
           (isodow(visit_date) - 1)::INTEGER AS dow,
           row_number() OVER (ORDER BY visit_date, air_store_id) - 1 AS position,
           count(*) OVER () AS n
    FROM observations
),
-- The observations used by each of five growing folds.
folds AS (
    SELECT fold::INTEGER AS fold, timeline.*,
           CASE WHEN position < n - (6 - fold) * (n // 6) THEN 'train' ELSE 'test' END AS role
    FROM timeline JOIN range(1, 6) AS numbers(fold) ON position < n - (5 - fold) * (n // 6)
    WHERE n >= 6
),
fences AS (
    SELECT q1, q3, q1 - 2.8 * (q3 - q1) AS lower_fence, q3 + 2.8 * (q3 - q1) AS upper_fence
    FROM (
        SELECT quantile_cont(visitors, 0.25) AS q1, quantile_cont(visitors, 0.75) AS q3
        FROM observations
    )
),
-- The observations without outliers.
trimmed AS (
    SELECT * FROM observations
    WHERE visitors = 0
       OR visitors > (SELECT lower_fence FROM fences)
      AND visitors < (SELECT upper_fence FROM fences)
),
-- Requests and forecasts with the store and date of their id, both null if it is malformed.
decoded AS (
    SELECT *, CASE WHEN visit_date IS NOT NULL THEN id[:-12] END AS air_store_id
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(id, '[^_]*_[^_]*_[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND id[-10:-7] <> '0000'
                    THEN try_cast(id[-10:] AS DATE) END AS visit_date
        FROM (
            SELECT 'requests' AS run, id, visitors FROM sample_submission
            UNION ALL SELECT 'a', id, visitors FROM forecast_run_a
            UNION ALL SELECT 'b', id, visitors FROM forecast_run_b
        )
    )
),
requests AS (
    SELECT id, air_store_id, visit_date, (isodow(visit_date) - 1)::INTEGER AS dow
    FROM decoded WHERE run = 'requests' AND visit_date IS NOT NULL
),
forecasts AS (
    SELECT run, id, air_store_id, visit_date, visitors
    FROM decoded WHERE run <> 'requests' AND visit_date IS NOT NULL AND isfinite(visitors)
),
-- Each forecast with its observation, if any, and the squares of its two errors.
scored AS (
    SELECT f.run, air_store_id, visit_date, f.visitors AS forecast, o.visitors AS actual,
           pow(f.visitors - o.visitors, 2) AS squared_error,
           pow(ln(1 + greatest(f.visitors, 0)) - ln(1 + o.visitors), 2) AS squared_log_error
    FROM forecasts f LEFT JOIN observations o USING (air_store_id, visit_date)
),
-- The kind of every day that has an observation or a forecast.
day_kinds AS (
    SELECT visit_date,
           CASE WHEN holiday_flg = 1 THEN 'holiday'
                WHEN isodow(visit_date) >= 6 THEN 'weekend'
                ELSE 'workday' END AS day_kind
    FROM (SELECT visit_date FROM observations UNION SELECT visit_date FROM forecasts)
    LEFT JOIN date_info ON calendar_date = visit_date
),
-- All bookings under their own system's store id.
all_bookings AS (
    SELECT 'air' AS source, air_store_id AS store_id,
           visit_datetime, reserve_datetime, reserve_visitors
    FROM air_reserve
    UNION ALL
    SELECT 'hpg', hpg_store_id, visit_datetime, reserve_datetime, reserve_visitors FROM hpg_reserve
),
-- The bookings of air stores from both systems.
linked_bookings AS (
    SELECT source, CASE source WHEN 'air' THEN store_id ELSE air_store_id END AS air_store_id,
           visit_datetime, reserve_datetime, reserve_visitors,
           visit_datetime::DATE AS visit_date,
           (visit_datetime::DATE - reserve_datetime::DATE)::INTEGER AS lead_days
    FROM all_bookings LEFT JOIN store_id_relation ON source = 'hpg' AND store_id = hpg_store_id
    WHERE source = 'air' OR hpg_store_id IS NOT NULL
),
booking_totals AS (
    SELECT source, air_store_id, visit_date, count(*) AS bookings,
           sum(lead_days)::BIGINT AS lead_days, sum(reserve_visitors)::BIGINT AS reserved
    FROM linked_bookings WHERE visit_date IS NOT NULL GROUP BY ALL
),
latest_bookings AS (
    SELECT * FROM linked_bookings
    WHERE source = 'air' OR lead_days IS NOT NULL AND reserve_visitors IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source, air_store_id, visit_date
        ORDER BY reserve_datetime DESC NULLS LAST, visit_datetime DESC,
                 reserve_visitors DESC NULLS LAST
    ) = 1
),
-- The observations with the guests booked for them.
booked_days AS (
    SELECT air_store_id, visit_date, visitors,
           coalesce(sum(reserve_visitors) FILTER (reserve_visitors > 0), 0)::BIGINT AS booked
    FROM observations LEFT JOIN linked_bookings USING (air_store_id, visit_date) GROUP BY ALL
),
-- The history after late reports and corrections, beside the count that was first observed.
corrected AS (
    SELECT air_store_id, visit_date, coalesce(u.visitors, o.visitors) AS visitors,
           received_at, o.visitors AS first_count
    FROM observations o
    FULL JOIN (
        SELECT * FROM visit_updates WHERE visitors >= 0
        QUALIFY row_number() OVER (
            PARTITION BY air_store_id, visit_date ORDER BY received_at DESC, visitors DESC
        ) = 1
    ) u USING (air_store_id, visit_date)
),
weekday_statistics AS (
    SELECT air_store_id, dow, min(visitors) AS min_visitors, avg(visitors) AS mean_visitors,
           quantile_cont(visitors, 0.5) AS median_visitors, max(visitors) AS max_visitors,
           count(*) AS count_observations
    FROM timeline GROUP BY ALL
),
-- The air stores with their prefecture, and null for coordinates that are not numbers.
air_stores AS (
    SELECT air_store_id, air_genre_name, air_area_name,
           string_split(air_area_name, ' ')[1] AS prefecture,
           CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude,
           CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude
    FROM air_store_info
)
