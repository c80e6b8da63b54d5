SELECT user_id, session_id, item_in_session, ts, start_time,
       strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time_text,
       hour(start_time)::INT AS hour, day(start_time)::INT AS day,
       weekofyear(start_time)::INT AS week,
       month(start_time)::INT AS month, year(start_time)::INT AS year,
       (dayofweek(start_time) + 1)::INT AS weekday
FROM plays
