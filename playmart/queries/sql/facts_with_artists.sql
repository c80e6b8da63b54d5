SELECT artist_id, start_time, user_id, artists.artist_name AS name
FROM facts JOIN song_data AS artists USING (artist_id)
