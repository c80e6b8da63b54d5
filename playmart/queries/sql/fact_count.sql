SELECT * FROM table_counts WHERE table_name = 'songplays'
