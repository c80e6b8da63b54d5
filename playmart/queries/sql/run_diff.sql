WITH corrected AS (
    SELECT artist_name, title, song_id, artist_id
    FROM song_data ANTI JOIN song_updates USING (song_id)
    UNION ALL
    SELECT artist_name, title, song_id, artist_id FROM song_updates WHERE song_id IS NOT NULL
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY song_id)
), old_run AS (
    SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM facts WHERE file_date < DATE '2025-01-01'
), new_run AS (
    SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM plays JOIN corrected ON artist = artist_name AND song = title
)
SELECT year(start_time)::INT AS year, month(start_time)::INT AS month,
       count(*) FILTER (fate = 'kept') AS kept, count(*) FILTER (fate = 'removed') AS removed,
       count(*) FILTER (fate = 'added') AS added
FROM (
    SELECT start_time, 'kept' AS fate FROM (FROM old_run INTERSECT ALL FROM new_run)
    UNION ALL SELECT start_time, 'removed' FROM (FROM old_run EXCEPT ALL FROM new_run)
    UNION ALL SELECT start_time, 'added' FROM (FROM new_run EXCEPT ALL FROM old_run)
)
GROUP BY ALL
