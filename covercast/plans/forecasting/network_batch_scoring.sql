WITH inputs AS (
    SELECT *, ln(1 + min(visitors) OVER ()) AS lo, ln(1 + max(visitors) OVER ()) AS hi,
           coalesce((ln(1 + visitors) - lo) / nullif(hi - lo, 0), 0) AS x
    FROM observations
),
units AS (
    SELECT *, tanh(tanh(x - 0.1 * u) / (1 + exp(-0.5 * u * x))) / (1 + exp(0.2 * u * x - 1)) AS h
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS u FROM inputs)
)
SELECT air_store_id, visit_date, 0.25 + 0.6 * sum(h) AS score,
       exp(lo + score * (hi - lo)) - 1 AS next_visitors
FROM units GROUP BY air_store_id, visit_date, lo, hi
