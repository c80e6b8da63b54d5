SELECT (dayofweek(start_time) + 1)::INT AS weekday, hour(start_time)::INT AS hour, level,
       count(*) AS plays, count(DISTINCT listener) AS listeners, count(DISTINCT song_id) AS songs
FROM facts WHERE ts IS NOT NULL GROUP BY ALL
