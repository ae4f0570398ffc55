SELECT air_store_id, visit_date,
       list([dow, month(visit_date), ln(1 + visitors)]::FLOAT[]) OVER (
           PARTITION BY air_store_id ORDER BY visit_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
       ) AS tensor,
       flatten(tensor) AS flat, ln(1 + visitors)::FLOAT AS target
FROM timeline
QUALIFY len(tensor) = 4
