SELECT field, label, row_number() OVER (PARTITION BY field ORDER BY label) - 1 AS code,
       count(*) AS row_count
FROM (
    SELECT 'air_genre_name' AS field, air_genre_name AS label FROM air_store_info
    UNION ALL SELECT 'air_area_name', air_area_name FROM air_store_info
    UNION ALL SELECT 'hpg_genre_name', hpg_genre_name FROM hpg_store_info
    UNION ALL SELECT 'hpg_area_name', hpg_area_name FROM hpg_store_info
    UNION ALL SELECT 'day_of_week', day_of_week FROM date_info
)
WHERE label IS NOT NULL
GROUP BY field, label
