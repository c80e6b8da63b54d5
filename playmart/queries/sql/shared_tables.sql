-- Common table expressions that every definition in this folder may use.
WITH plays AS (
    SELECT *, epoch_ms(ts) AS start_time, nullif(user_id, '') AS listener FROM log_data
    WHERE page = 'NextSong'
), listener_plays AS (
    SELECT * FROM plays WHERE listener IS NOT NULL AND ts IS NOT NULL
), facts AS (
    SELECT plays.*, song_data.* RENAME (year AS release_year)
    FROM plays JOIN song_data ON artist = artist_name AND song = title
), unmatched AS (
    SELECT * FROM plays ANTI JOIN song_data ON artist = artist_name AND song = title
), users AS (
    SELECT DISTINCT user_id, first_name, last_name, gender, level FROM plays
), seconds AS (
    SELECT DISTINCT date_trunc('second', start_time) AS clock FROM plays
), table_counts AS (
    SELECT 'songs' AS table_name, count(*) AS row_count FROM song_data
    UNION ALL SELECT 'artists', count(*) FROM song_data
    UNION ALL SELECT 'users', count(*) FROM users
    UNION ALL SELECT 'time', count(*) FROM seconds
    UNION ALL SELECT 'songplays', count(*) FROM facts
), joined_star AS (
    SELECT facts.user_id, facts.song_id, users.last_name, facts.start_time,
           artists.artist_name AS name, songs.title
    FROM facts
    JOIN users ON users.user_id = facts.user_id
    JOIN song_data AS songs ON songs.song_id = facts.song_id
    JOIN song_data AS artists ON artists.artist_id = facts.artist_id
    JOIN seconds ON clock = facts.start_time
), ranked_plays AS (
    -- Recency 1 is a user's latest play.
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY ts DESC NULLS LAST, session_id DESC NULLS LAST,
            item_in_session DESC NULLS LAST,
            first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST,
                level DESC NULLS LAST) AS recency
    FROM plays WHERE user_id IS NOT NULL
), unique_songs AS (
    SELECT song_id, title, artist_id, year, duration,
           count(*) OVER (PARTITION BY song_id) AS records
    FROM song_data WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, artist_id, year, duration) = 1
), unique_artists AS (
    SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
           artist_longitude AS longitude, count(*) OVER (PARTITION BY artist_id) AS records
    FROM song_data WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY artist_id ORDER BY artist_latitude IS NULL OR artist_longitude IS NULL,
            coalesce(artist_location, '') = '',
            artist_name, artist_location, artist_latitude, artist_longitude) = 1
), session_steps AS (
    SELECT *, lead(artist) OVER in_order AS next_artist, lead(song) OVER in_order AS next_song,
           lead(ts) OVER in_order AS next_ts
    FROM (
        SELECT user_id, session_id, ts, item_in_session, artist, song,
               max(length) FILTER (length > 0 AND isfinite(length)) AS length
        FROM listener_plays WHERE session_id IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
        GROUP BY ALL
    )
    WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY ts, item_in_session NULLS FIRST,
        artist, song)
), song_texts AS (
    SELECT *, CASE WHEN json_valid(raw_json) AND regexp_matches(raw_json, '^\s*\{')
           THEN raw_json END AS doc
    FROM song_files WHERE regexp_matches(raw_json, '\S')
), log_texts AS (
    SELECT *, CASE WHEN json_valid(raw_json) AND regexp_matches(raw_json, '^\s*\{')
           THEN raw_json END AS doc
    FROM log_lines WHERE regexp_matches(raw_json, '\S')
), parsed_songs AS (
    SELECT file_path, raw_json,
           doc ->> 'song_id' AS song_id,
           doc ->> 'title' AS title,
           CASE WHEN json_type(doc, 'duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN try_cast(doc ->> 'duration' AS DOUBLE) END AS duration,
           CASE WHEN json_type(doc, 'year') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(doc ->> 'year' AS BIGINT) END AS year,
           CASE WHEN json_type(doc, 'num_songs') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(doc ->> 'num_songs' AS BIGINT) END AS num_songs,
           doc ->> 'artist_id' AS artist_id,
           doc ->> 'artist_name' AS artist_name,
           doc ->> 'artist_location' AS artist_location,
           CASE WHEN json_type(doc, 'artist_latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN try_cast(doc ->> 'artist_latitude' AS DOUBLE) END AS artist_latitude,
           CASE WHEN json_type(doc, 'artist_longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN try_cast(doc ->> 'artist_longitude' AS DOUBLE) END AS artist_longitude,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN ((doc ->> 'duration') IS NOT NULL AND duration IS NULL)
                  OR ((doc ->> 'year') IS NOT NULL AND year IS NULL)
                  OR ((doc ->> 'num_songs') IS NOT NULL AND num_songs IS NULL)
                  OR ((doc ->> 'artist_latitude') IS NOT NULL AND artist_latitude IS NULL)
                  OR ((doc ->> 'artist_longitude') IS NOT NULL AND artist_longitude IS NULL)
                      THEN 'wrong_type' END AS fault
    FROM song_texts
), parsed_events AS (
    SELECT file_path, line_no, raw_json,
           doc ->> 'userId' AS user_id,
           CASE WHEN json_type(doc, 'sessionId') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(doc ->> 'sessionId' AS BIGINT) END AS session_id,
           CASE WHEN json_type(doc, 'itemInSession') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(doc ->> 'itemInSession' AS BIGINT) END AS item_in_session,
           CASE WHEN json_type(doc, 'ts') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(doc ->> 'ts' AS BIGINT) END AS ts,
           doc ->> 'page' AS page,
           doc ->> 'artist' AS artist,
           doc ->> 'song' AS song,
           CASE WHEN json_type(doc, 'length') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN try_cast(doc ->> 'length' AS DOUBLE) END AS length,
           doc ->> 'level' AS level,
           doc ->> 'firstName' AS first_name,
           doc ->> 'lastName' AS last_name,
           doc ->> 'gender' AS gender,
           doc ->> 'registration' AS registration,
           doc ->> 'location' AS location,
           doc ->> 'userAgent' AS user_agent,
           doc ->> 'auth' AS auth,
           doc ->> 'method' AS method,
           CASE WHEN json_type(doc, 'status') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(doc ->> 'status' AS BIGINT) END AS status,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN ((doc ->> 'sessionId') IS NOT NULL AND session_id IS NULL)
                  OR ((doc ->> 'itemInSession') IS NOT NULL AND item_in_session IS NULL)
                  OR ((doc ->> 'ts') IS NOT NULL AND ts IS NULL)
                  OR ((doc ->> 'length') IS NOT NULL AND length IS NULL)
                  OR ((doc ->> 'status') IS NOT NULL AND status IS NULL)
                      THEN 'wrong_type' END AS fault
    FROM log_texts
)
