SELECT run, id, visitors, greatest(visitors, 0) AS clipped,
       visitors - min(visitors) OVER (PARTITION BY run) AS shifted
FROM forecasts
