SELECT run, visit_date, count(*) AS stores, avg(visitors) AS mean_visitors,
       max(visitors) AS max_visitors, min(visitors) AS min_visitors,
       stddev_samp(visitors) AS stddev_visitors, max(visitors) - min(visitors) AS range_visitors,
       first(air_store_id ORDER BY visitors DESC, air_store_id) AS top_store,
       first(air_store_id ORDER BY visitors, air_store_id) AS bottom_store,
       day_kind
FROM forecasts JOIN day_kinds USING (visit_date)
GROUP BY ALL
