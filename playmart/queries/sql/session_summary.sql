SELECT user_id, session_id, epoch_ms(min(ts)) AS started_at, epoch_ms(max(ts)) AS ended_at,
       count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT (artist, song))
       FILTER (page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL) AS songs,
       coalesce(sum(length) FILTER (page = 'NextSong' AND length > 0 AND isfinite(length)),
       0) AS music_seconds,
       list(page ORDER BY ts DESC, item_in_session DESC NULLS LAST,
       page DESC NULLS LAST)[1] AS last_page
FROM log_data WHERE user_id <> '' AND session_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
