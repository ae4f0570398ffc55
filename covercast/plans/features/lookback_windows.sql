SELECT air_store_id, visit_date,
       list(visitors) OVER (
           PARTITION BY air_store_id ORDER BY visit_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
       ) AS previous_visitors,
       visitors
FROM observations
QUALIFY len(previous_visitors) = 7
