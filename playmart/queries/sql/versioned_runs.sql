WITH early AS (SELECT * FROM plays WHERE file_date < DATE '2024-12-01')
SELECT '2025-02-01-00-00-00-000000' AS run_id, * FROM table_counts
UNION ALL
SELECT '2024-12-01-00-00-00-000000', * FROM (
    SELECT * FROM table_counts WHERE table_name IN ('songs', 'artists')
    UNION ALL SELECT 'users', count(*)
    FROM (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM early)
    UNION ALL SELECT 'time', count(*)
    FROM (SELECT DISTINCT date_trunc('second', start_time) FROM early)
    UNION ALL SELECT 'songplays', count(*)
    FROM early JOIN song_data ON artist = artist_name AND song = title
)
