SELECT year(start_time)::INT AS year, month(start_time)::INT AS month,
       count(*) FILTER (file_date < DATE '2025-01-01') AS rows_before, count(*) AS rows_after,
       bool_or(file_date >= DATE '2025-01-01') AS replaced
FROM facts GROUP BY 1, 2
