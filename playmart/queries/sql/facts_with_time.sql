SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
       hour(clock)::INT AS hour, day(clock)::INT AS day, weekofyear(clock)::INT AS week,
       month(clock)::INT AS month, year(clock)::INT AS year, (dayofweek(clock) + 1)::INT AS weekday
FROM facts JOIN seconds ON clock = start_time
