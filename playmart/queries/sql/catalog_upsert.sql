WITH newest AS (
    SELECT song_id, title, artist_id, year, duration,
           make_timestamp(epoch_us(delivered_at)) AS delivered_at
    FROM song_updates WHERE song_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY song_id ORDER BY song_updates.delivered_at DESC, title, artist_id, year,
        duration) = 1
)
SELECT newest.*,
       CASE WHEN stored.records IS NULL THEN 'inserted'
            WHEN (stored.title, stored.artist_id, stored.year, stored.duration)
                 IS NOT DISTINCT FROM (newest.title, newest.artist_id, newest.year, newest.duration)
                     THEN 'unchanged'
            ELSE 'updated' END AS change
FROM newest LEFT JOIN unique_songs AS stored USING (song_id)
UNION ALL
SELECT * EXCLUDE (records), NULL, 'unchanged' FROM unique_songs ANTI JOIN newest USING (song_id)
