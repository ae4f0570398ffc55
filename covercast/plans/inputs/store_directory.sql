SELECT a.*, r.hpg_store_id, hpg_genre_name, hpg_area_name,
       h.latitude AS hpg_latitude, h.longitude AS hpg_longitude
FROM air_stores a
LEFT JOIN store_id_relation r USING (air_store_id)
LEFT JOIN hpg_store_info h
       ON h.hpg_store_id = r.hpg_store_id
      AND hpg_genre_name IS NOT NULL AND hpg_area_name IS NOT NULL
      AND NOT isnan(h.latitude) AND NOT isnan(h.longitude)
