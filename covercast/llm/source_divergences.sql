WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
),
occurrences AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
),
kept AS (
    SELECT lang, term, count(*)::HUGEINT AS uses
    FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc) >= 10
),
overall AS (
    SELECT lang, term,
           1 + 1000000000 * (uses + 2) // sum(uses + 2) OVER (PARTITION BY lang) AS q
    FROM kept
),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, q, coalesce(uses, 0)::HUGEINT AS uses
    FROM sources JOIN overall USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS uses FROM occurrences GROUP BY ALL)
        USING (lang, source, term)
),
shares AS (
    SELECT *, 1 + 1000000000 * (uses + 2) // sum(uses + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
),
distances AS (
    SELECT lang, own.source, other.source AS item,
           sum((own.p - other.p) * (own.p - other.p) // (own.p + other.p)) AS value
    FROM shares AS own JOIN shares AS other USING (lang, term)
    GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
