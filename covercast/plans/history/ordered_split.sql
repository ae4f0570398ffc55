SELECT air_store_id, visit_date, visitors,
       CASE WHEN position < floor(n * 0.7::DOUBLE) THEN 'train' ELSE 'test' END AS role_70,
       CASE WHEN position < floor(n * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS role_80
FROM timeline
