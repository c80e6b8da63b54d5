SELECT * EXCLUDE (file_date), min(file_date) AS first_file_date, count(*) AS copies FROM log_data
GROUP BY ALL
