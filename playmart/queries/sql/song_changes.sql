WITH deliveries AS (
    SELECT song_id, title, artist_id, year, duration,
           make_timestamp(epoch_us(delivered_at)) AS delivered_at
    FROM song_updates
), records AS (
    SELECT *, dense_rank() OVER (ORDER BY date_trunc('month', delivered_at)) AS revision
    FROM deliveries
    UNION ALL
    SELECT song_id, title, artist_id, year, duration, NULL, 0 FROM song_data
), winners AS (
    SELECT *, (title, artist_id, year, duration) AS details FROM records WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id, revision ORDER BY delivered_at DESC, title, artist_id, year, duration
    ) = 1
)
SELECT song_id, title, artist_id, year, duration, delivered_at,
       CASE WHEN lag(revision) OVER history IS NULL THEN 'inserted'
            WHEN lag(details) OVER history IS DISTINCT FROM details THEN 'updated' END AS change,
       revision
FROM winners
WINDOW history AS (PARTITION BY song_id ORDER BY revision)
QUALIFY change IS NOT NULL
