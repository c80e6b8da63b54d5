WITH delivered AS (
    SELECT *, if(epoch_ms(ts)::DATE = file_date, hour(epoch_ms(ts)), NULL) AS own_hour
    FROM (SELECT *, count(*) AS copies FROM log_feed GROUP BY ALL)
), files AS (
    SELECT file_date, sum(copies)::BIGINT AS row_count, count(*) AS events,
           count(*) FILTER (copies > 1) AS repeated, max(own_hour)::INT AS last_hour,
           count(own_hour) AS on_time
    FROM delivered GROUP BY file_date
), calendar AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS day
    FROM files
)
SELECT day AS file_date, coalesce(row_count, 0) AS row_count, coalesce(events, 0) AS events,
       coalesce(repeated, 0) AS repeated_events, last_hour,
       CASE WHEN events IS NULL THEN 'missing'
            WHEN repeated * 2 > events THEN 'doubled'
            WHEN last_hour IS NULL THEN 'late_only'
            WHEN later * 3 >= earlier AND later / earlier * on_time >= 50 THEN 'cut_short'
            ELSE 'ok' END AS verdict
FROM calendar LEFT JOIN (
    SELECT *, (SELECT count(*) FROM delivered WHERE own_hour > last_hour) AS later,
           (SELECT count(*) FROM delivered WHERE own_hour <= last_hour) AS earlier
    FROM files
) ON file_date = day
