WITH split AS (
    SELECT file_name, line_no,
           [CASE WHEN field LIKE '"%"' THEN field[2:-2] ELSE field END
            FOR field IN string_split(regexp_replace(line_text, '\r$', ''), ',')] AS fields
    FROM (SELECT DISTINCT * FROM reserve_csv_lines) WHERE line_no <> 1
),
judged AS (
    SELECT *,
           [text = '' OR coalesce(
                length(text) = 19 AND text >= '0001'
                AND strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text, false
            ) FOR text IN fields[2:3]] AS times_are_good,
           CASE WHEN fields IS NULL OR len(fields) <> 4 THEN 'field_count'
                WHEN NOT regexp_full_match(fields[1], '(air|hpg)_[0-9a-f]{16}') THEN 'store_id'
                WHEN list_contains(times_are_good, false) THEN 'timestamp'
                WHEN NOT regexp_full_match(fields[4], '[0-9]{0,9}') THEN 'size'
                ELSE 'ok' END AS status
    FROM split
)
SELECT file_name, line_no, status, good[1] AS store_id,
       try_cast(good[2] AS TIMESTAMP) AS visit_datetime,
       try_cast(good[3] AS TIMESTAMP) AS reserve_datetime,
       try_cast(good[4] AS BIGINT) AS reserve_visitors
FROM (SELECT *, CASE WHEN status = 'ok' THEN fields END AS good FROM judged)
