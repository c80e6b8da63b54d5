SELECT song_id, title, nullif(artist_id, '') AS artist_id, year, duration FROM song_data
