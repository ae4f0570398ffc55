SELECT (CASE WHEN position < 17 THEN 0 ELSE 17 END)::BIGINT AS page_offset,
       position, air_store_id, visit_date, visitors
FROM timeline
WHERE position BETWEEN 0 AND 4 OR position BETWEEN 17 AND 21
