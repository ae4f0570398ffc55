SELECT run, id, CASE WHEN visit_date IS NULL THEN 'malformed_id' ELSE 'missing_value' END AS reason
FROM decoded ANTI JOIN forecasts USING (run, id)
WHERE run <> 'requests'
