SELECT * FROM log_data WHERE page = 'NextSong'
