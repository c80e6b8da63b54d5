WITH states AS (
    SELECT song_id, title, artist_id, year, duration,
           make_timestamp(epoch_us(delivered_at)) AS valid_from
    FROM (SELECT *, NULL AS delivered_at FROM song_data UNION ALL BY NAME SELECT *
        FROM song_updates)
    WHERE song_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY song_id, delivered_at ORDER BY title, artist_id, year, duration) = 1
), changes AS (
    SELECT * FROM states
    WINDOW in_order AS (PARTITION BY song_id ORDER BY valid_from NULLS FIRST)
    QUALIFY lag(song_id) OVER in_order IS NULL
         OR (title, artist_id, year, duration) IS DISTINCT
         FROM lag((title, artist_id, year, duration)) OVER in_order
)
SELECT song_id, (row_number() OVER in_order)::INT AS version, title, artist_id, year, duration,
       valid_from, lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY song_id ORDER BY valid_from NULLS FIRST)
