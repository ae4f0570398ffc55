WITH restaurants AS (
    FROM (
        SELECT air_store_id, air_genre_name, latitude, longitude FROM air_store_info
        UNION ALL
        SELECT NULL, NULL, latitude, longitude
        FROM hpg_store_info
        ANTI JOIN (FROM store_id_relation SEMI JOIN air_store_info USING (air_store_id))
        USING (hpg_store_id)
    )
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
counted AS (
    SELECT a.air_store_id, count(*) - 1 AS neighbours,
           count(*) FILTER (
               a.air_genre_name = b.air_genre_name AND a.air_store_id <> b.air_store_id
           ) AS genre_neighbours
    FROM restaurants a JOIN restaurants b
      ON pow(sin(radians(a.latitude - b.latitude) / 2), 2)
         + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(a.longitude - b.longitude) / 2), 2) <= pow(sin(5 / 6371 / 2), 2)
    WHERE a.air_store_id IS NOT NULL
    GROUP BY ALL
)
SELECT air_store_id, neighbours, genre_neighbours,
       neighbours / nullif(avg(neighbours) OVER (), 0) AS relative_density
FROM air_store_info LEFT JOIN counted USING (air_store_id)
