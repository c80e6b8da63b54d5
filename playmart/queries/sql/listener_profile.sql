WITH heard AS (
    SELECT * FROM facts WHERE listener IS NOT NULL AND ts IS NOT NULL
), favourites AS (
    SELECT user_id, artist_id AS top_artist_id FROM heard WHERE artist_id IS NOT NULL
    GROUP BY user_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id) = 1
), streaks AS (
    SELECT user_id, count(*) AS days
    FROM (
        SELECT user_id, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INT AS streak
        FROM (SELECT DISTINCT user_id, start_time::DATE AS day FROM heard)
    )
    GROUP BY user_id, streak
)
SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs,
       count(DISTINCT artist_id) AS artists, top_artist_id,
       count(DISTINCT start_time::DATE)::INT AS active_days, longest_streak,
       min(start_time) AS first_play, max(start_time) AS last_play
FROM heard
LEFT JOIN favourites USING (user_id)
JOIN (SELECT user_id, max(days)::INT AS longest_streak FROM streaks
    GROUP BY user_id) USING (user_id)
GROUP BY user_id, top_artist_id, longest_streak
