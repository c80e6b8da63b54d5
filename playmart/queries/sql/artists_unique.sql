SELECT * FROM unique_artists
