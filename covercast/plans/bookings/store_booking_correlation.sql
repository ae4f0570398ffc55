SELECT air_store_id, count(*) AS days, count(*) FILTER (booked > 0) AS booked_days,
       CASE WHEN count(DISTINCT booked) > 1 AND count(DISTINCT visitors) > 1
            THEN corr(booked, visitors) END AS r
FROM booked_days GROUP BY ALL
