SELECT air_store_id,
       CASE WHEN air_genre_name IS NOT NULL
            THEN dense_rank() OVER (ORDER BY air_genre_name NULLS LAST) - 1 END AS air_genre_name,
       CASE WHEN air_area_name IS NOT NULL
            THEN dense_rank() OVER (ORDER BY air_area_name NULLS LAST) - 1 END AS air_area_name,
       latitude, longitude
FROM air_stores
