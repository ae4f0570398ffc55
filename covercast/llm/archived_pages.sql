WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
),
ranked AS (
    SELECT
        *,
        max(page_id) OVER (PARTITION BY payload) AS original,
        strlen(payload) >= 1000 AND page_id IS DISTINCT FROM original AS revisits
    FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN revisits THEN original END AS refers_to
FROM ranked
