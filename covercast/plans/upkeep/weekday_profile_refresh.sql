SELECT air_store_id, (isodow(visit_date) - 1)::INTEGER AS dow,
       min(visitors) AS min_visitors, avg(visitors) AS mean_visitors,
       quantile_cont(visitors, 0.5) AS median_visitors, max(visitors) AS max_visitors,
       count(*) AS count_observations, count(received_at) > 0 AS refreshed
FROM corrected GROUP BY ALL
