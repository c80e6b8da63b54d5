SELECT user_id, start_time, facts.level, song_id, artist_id, session_id, location, user_agent,
       users.first_name, users.last_name, users.gender
FROM facts JOIN users USING (user_id)
