SELECT song_id, start_time, user_id, level, facts.artist_id, session_id, location, user_agent,
       songs.title, songs.year, songs.duration
FROM facts JOIN song_data AS songs USING (song_id)
