SELECT prefecture, air_genre_name,
       year(visit_date)::INTEGER AS year, month(visit_date)::INTEGER AS month,
       count(DISTINCT air_store_id) AS stores, count(*) AS observations,
       sum(visitors)::BIGINT AS total_visitors, avg(visitors) AS mean_visitors
FROM observations JOIN air_stores USING (air_store_id)
GROUP BY ALL
