WITH counts AS (
    SELECT file_date, count(*) AS events FROM log_data GROUP BY file_date
), calendar AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS day
    FROM counts
)
SELECT day AS file_date, coalesce(events, 0) AS events, usual,
       CASE WHEN events IS NULL THEN 'missing'
            WHEN events < usual / 2 THEN 'low'
            WHEN events > usual * 2 THEN 'high'
            ELSE 'ok' END AS verdict
FROM (SELECT day, (SELECT median(events) FROM counts
    WHERE day - file_date IN (7, 14, 21, 28)) AS usual FROM calendar)
LEFT JOIN counts ON file_date = day
