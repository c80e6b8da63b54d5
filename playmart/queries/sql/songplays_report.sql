SELECT * FROM joined_star
ORDER BY start_time, user_id, song_id, last_name NULLS FIRST, name NULLS FIRST, title NULLS FIRST
LIMIT 20
