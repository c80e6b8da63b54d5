WITH events AS (
    SELECT DISTINCT user_id, session_id, item_in_session, ts, page, artist, song
    FROM log_data
    WHERE page IN ('NextSong', 'Thumbs Up', 'Add to Playlist')
      AND user_id <> '' AND session_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (page = 'NextSong') OVER (
        PARTITION BY user_id, session_id
        ORDER BY ts, item_in_session NULLS FIRST, page <> 'NextSong',
                 artist NULLS FIRST, song NULLS FIRST
        ROWS UNBOUNDED PRECEDING) AS play
    FROM events
), per_play AS (
    SELECT max(artist) FILTER (page = 'NextSong') AS artist,
           max(song) FILTER (page = 'NextSong') AS song,
           count(*) FILTER (page = 'Thumbs Up') AS thumbs,
           count(*) FILTER (page = 'Add to Playlist') AS adds
    FROM numbered GROUP BY user_id, session_id, play
)
SELECT artist, song, count(*) AS plays, sum(thumbs)::BIGINT AS thumbs_up,
       sum(adds)::BIGINT AS playlist_adds, count(*) FILTER (thumbs + adds > 0) AS liked_plays,
       liked_plays / count(*) AS like_rate
FROM per_play WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY artist, song
