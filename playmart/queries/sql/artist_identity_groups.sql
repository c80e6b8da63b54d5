WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, nullif(trim(lower(artist_name), ' '), '') AS name FROM song_data
    WHERE artist_id IS NOT NULL
), reached (artist_id, other) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT reached.artist_id, namesake.artist_id
    FROM reached JOIN names ON names.artist_id = reached.other JOIN names AS namesake USING (name)
)
SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY artist_id
