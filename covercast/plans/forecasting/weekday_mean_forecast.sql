SELECT id,
       coalesce(mean_visitors, genre_mean, (SELECT avg(visitors) FROM observations)) AS visitors,
       CASE WHEN mean_visitors IS NOT NULL THEN 'store_weekday'
            WHEN genre_mean IS NOT NULL THEN 'genre_weekday'
            ELSE 'overall' END AS basis
FROM requests
LEFT JOIN air_store_info USING (air_store_id)
LEFT JOIN weekday_statistics USING (air_store_id, dow)
LEFT JOIN (
    SELECT air_genre_name, dow, avg(visitors) AS genre_mean
    FROM timeline JOIN air_store_info USING (air_store_id) GROUP BY ALL
) USING (air_genre_name, dow)
