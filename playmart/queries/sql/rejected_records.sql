SELECT * FROM (
    SELECT 'catalog' AS dataset, file_path, 1::BIGINT AS line_no,
           coalesce(fault, CASE WHEN coalesce(song_id, '') = '' OR coalesce(artist_id, '') = ''
           THEN 'missing_key' END) AS reason,
           raw_json
    FROM parsed_songs
    UNION ALL
    SELECT 'log', file_path, line_no,
           coalesce(fault, CASE WHEN page = 'NextSong'
           AND (ts IS NULL OR coalesce(user_id, '') = '') THEN 'missing_key' END),
           raw_json
    FROM parsed_events
)
WHERE reason IS NOT NULL
