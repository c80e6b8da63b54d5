SELECT facts.user_id, facts.song_id, ranked_plays.last_name, facts.start_time, name,
       unique_songs.title
FROM facts
JOIN ranked_plays ON ranked_plays.user_id = facts.user_id AND recency = 1
JOIN unique_songs ON unique_songs.song_id = facts.song_id
JOIN unique_artists ON unique_artists.artist_id = facts.artist_id
WHERE facts.ts IS NOT NULL
ORDER BY facts.start_time, facts.user_id, facts.song_id, name NULLS FIRST
LIMIT 20
