SELECT id, (SELECT avg(visitors) FROM trimmed) AS visitors FROM sample_submission
