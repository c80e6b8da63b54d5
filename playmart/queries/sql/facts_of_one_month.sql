SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
       year(start_time)::INT AS year, month(start_time)::INT AS month
FROM facts
WHERE start_time >= TIMESTAMP '2024-12-01' AND start_time < TIMESTAMP '2025-01-01'
