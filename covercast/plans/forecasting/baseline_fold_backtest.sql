WITH overall AS (
    SELECT fold, count(*) AS train_rows, avg(visitors) AS overall_mean
    FROM folds WHERE role = 'train' GROUP BY ALL
),
by_weekday AS (
    SELECT fold, air_store_id, dow, avg(visitors) AS mean, quantile_cont(visitors, 0.5) AS middle
    FROM folds WHERE role = 'train' GROUP BY ALL
),
predictions AS (
    SELECT fold, train_rows, visitors,
           unnest(['overall_mean', 'weekday_mean', 'weekday_median']) AS baseline,
           coalesce(unnest([overall_mean, mean, middle]), overall_mean) AS predicted
    FROM folds JOIN overall USING (fold) LEFT JOIN by_weekday USING (fold, air_store_id, dow)
    WHERE role = 'test'
)
SELECT fold, baseline, train_rows, count(*) AS test_rows,
       sqrt(avg(pow(predicted - visitors, 2))) AS rmse,
       sqrt(avg(pow(ln(1 + predicted) - ln(1 + visitors), 2))) AS rmsle
FROM predictions GROUP BY ALL
