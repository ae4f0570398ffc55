WITH variables AS (
    SELECT air_store_id, visit_date, visitors, dow AS scaled_dow, year(visit_date) AS scaled_year,
           month(visit_date) AS scaled_month, ln(1 + visitors) AS scaled_target
    FROM timeline
)
SELECT air_store_id, visit_date,
       coalesce(
           (COLUMNS('scaled_') - min(COLUMNS('scaled_')) OVER ())
           / nullif(max(COLUMNS('scaled_')) OVER () - min(COLUMNS('scaled_')) OVER (), 0),
           0
       ),
       visitors::DOUBLE AS restored_visitors
FROM variables
