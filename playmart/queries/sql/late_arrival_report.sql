SELECT *, events / sum(events) OVER (PARTITION BY file_date) AS share
FROM (
    SELECT file_date, (file_date - epoch_ms(ts)::DATE)::INT AS days_late, count(*) AS events,
           count(*) FILTER (page = 'NextSong') AS plays
    FROM log_data GROUP BY ALL
)
