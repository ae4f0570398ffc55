SELECT air_store_id, visit_date,
       [dow, year(visit_date), month(visit_date),
        min_visitors, mean_visitors, median_visitors, max_visitors, count_observations,
        coalesce(latitude, -1), coalesce(longitude, -1)]::FLOAT[] AS features,
       visitors::FLOAT AS label
FROM timeline
JOIN weekday_statistics USING (air_store_id, dow)
LEFT JOIN air_stores USING (air_store_id)
