SELECT * FROM unique_songs
