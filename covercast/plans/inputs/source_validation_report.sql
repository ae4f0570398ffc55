WITH facts AS (
    SELECT 'air_visit_data' AS table_name, air_store_id AS store_id,
           visit_date::TIMESTAMP AS due, visit_date::TIMESTAMP AS made, visitors AS guests
    FROM air_visit_data
    UNION ALL
    SELECT source || '_reserve', store_id, visit_datetime, reserve_datetime, reserve_visitors
    FROM all_bookings
),
faults AS (
    SELECT table_name, unnest([
        'total',
        CASE WHEN due IS NULL OR made IS NULL OR guests IS NULL THEN 'null_value' END,
        CASE WHEN nth_copy > 1 THEN 'repeated_row' END,
        CASE WHEN guests < 0 THEN 'negative_count' END,
        CASE WHEN table_name = 'hpg_reserve'
              AND store_id NOT IN (SELECT hpg_store_id FROM hpg_store_info)
               OR table_name <> 'hpg_reserve'
              AND store_id NOT IN (SELECT air_store_id FROM air_store_info)
             THEN 'unknown_store' END,
        CASE WHEN due IS NOT NULL
              AND due::DATE NOT IN (SELECT calendar_date FROM date_info) THEN 'off_calendar' END,
        CASE WHEN made > due THEN 'booked_after_visit' END,
        CASE WHEN store_id NOT IN (SELECT hpg_store_id FROM store_id_relation)
             THEN 'unlinked_store' END
    ]) AS fault
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY table_name, store_id, due, made, guests) AS nth_copy
        FROM facts
    )
    UNION ALL
    SELECT 'sample_submission', unnest([
        'total',
        CASE WHEN air_store_id IS NULL THEN 'malformed_id'
             WHEN air_store_id NOT IN (SELECT air_store_id FROM observations) THEN 'no_history' END
    ])
    FROM decoded WHERE run = 'requests'
),
checks AS (
    SELECT table_name, unnest(
        ['null_value', 'repeated_row', 'negative_count', 'unknown_store', 'off_calendar'] || more
    ) AS check_name
    FROM (
        VALUES ('air_visit_data', []::VARCHAR[]),
               ('air_reserve', ['booked_after_visit']),
               ('hpg_reserve', ['booked_after_visit', 'unlinked_store'])
    ) AS fact_tables(table_name, more)
    UNION ALL SELECT 'sample_submission', unnest(['malformed_id', 'no_history'])
)
SELECT table_name, check_name,
       coalesce(sum(n) FILTER (fault = check_name), 0)::BIGINT AS bad_rows,
       coalesce(sum(n) FILTER (fault = 'total'), 0)::BIGINT AS total_rows
FROM checks
LEFT JOIN (SELECT table_name, fault, count(*) AS n FROM faults GROUP BY ALL) USING (table_name)
GROUP BY ALL
