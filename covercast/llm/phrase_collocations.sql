WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
),
runs AS (
    SELECT lang, unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
),
frequent AS (
    SELECT lang, words, count(*) AS uses
    FROM (SELECT lang, unnest([[one], [one, two], [one, two, three]]) AS words FROM runs)
    WHERE words[-1] IS NOT NULL
    GROUP BY ALL HAVING uses >= 10
),
fragments AS (
    SELECT lang, words
    FROM frequent JOIN (
        SELECT lang, unnest([words[1:2], words[2:3]]) AS words, uses AS longer
        FROM frequent WHERE len(frequent.words) = 3
    ) USING (lang, words)
    WHERE 100 * longer >= 50 * uses
),
cuts AS (
    SELECT lang, words, uses AS a, unnest(range(1, len(words))) AS k
    FROM frequent ANTI JOIN fragments USING (lang, words)
),
scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.uses AS l, rest.uses AS r,
           (1000000::HUGEINT * a * a // (head.uses::HUGEINT * rest.uses))::BIGINT AS score
    FROM cuts
    JOIN frequent AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN frequent AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM runs GROUP BY ALL) USING (lang)
QUALIFY rank <= 2000
