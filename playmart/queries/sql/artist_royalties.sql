WITH paid_once AS (
    SELECT DISTINCT user_id, session_id, item_in_session, ts, artist, song
    FROM log_data WHERE page = 'NextSong' AND ts IS NOT NULL
), owners AS (
    SELECT artist_name AS artist, title AS song, min(artist_id) AS artist_id
    FROM song_data GROUP BY ALL
), credited AS (
    SELECT year(epoch_ms(ts))::INT AS year, month(epoch_ms(ts))::INT AS month, artist_id,
           count(*) AS plays
    FROM paid_once LEFT JOIN owners USING (artist, song) GROUP BY ALL
), shares AS (
    SELECT *, 100000000::HUGEINT * plays // sum(plays) OVER months AS whole,
           100000000::HUGEINT * plays % sum(plays) OVER months AS remainder
    FROM credited WINDOW months AS (PARTITION BY year, month)
)
SELECT year, month, artist_id, plays,
       (whole + (row_number() OVER (PARTITION BY year, month
                                    ORDER BY remainder DESC, artist_id NULLS LAST)
                 <= 100000000 - sum(whole) OVER (PARTITION BY year, month))::INT)::BIGINT AS cents
FROM shares
