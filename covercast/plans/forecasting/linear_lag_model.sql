WITH samples AS (
    SELECT is_train, ln(1 + visitors) AS y,
           ln(1 + lag(visitors) OVER (PARTITION BY air_store_id, is_train ORDER BY visit_date)) AS x
    FROM (SELECT *, position < n * 4 // 5 AS is_train FROM timeline)
    QUALIFY x IS NOT NULL
),
fitted AS (
    SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM samples WHERE is_train HAVING count(DISTINCT x) > 1
)
SELECT count(*) FILTER (is_train) AS train_samples, count(*) FILTER (NOT is_train) AS test_samples,
       any_value(slope) AS slope, any_value(intercept) AS intercept,
       sqrt(avg(pow(y - intercept - slope * x, 2)) FILTER (NOT is_train)) AS test_rmsle
FROM (
    SELECT *, (SELECT slope FROM fitted) AS slope, (SELECT intercept FROM fitted) AS intercept
    FROM samples
)
