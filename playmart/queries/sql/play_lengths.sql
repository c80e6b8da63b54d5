SELECT year(start_time) AS year, month(start_time) AS month, level, list(length) AS lengths
FROM plays WHERE ts IS NOT NULL AND length > 0 AND isfinite(length) GROUP BY ALL
