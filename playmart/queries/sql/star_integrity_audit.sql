WITH held AS (
    SELECT dimension, key, count(*) AS copies FROM (
        SELECT 'songs' AS dimension, song_id AS key FROM song_data
        UNION ALL SELECT 'artists', artist_id FROM song_data
        UNION ALL SELECT 'users', user_id FROM users
        UNION ALL SELECT 'time', clock::VARCHAR FROM seconds
    ) GROUP BY ALL
), referred AS (
    SELECT dimension, count(*) FILTER (copies IS NULL) AS without_row,
           count(*) FILTER (copies > 1) AS with_many FROM (
        SELECT 'songs' AS dimension, song_id AS key FROM facts
        UNION ALL SELECT 'artists', artist_id FROM facts
        UNION ALL SELECT 'users', user_id FROM facts
        UNION ALL SELECT 'time', start_time::VARCHAR FROM facts
    ) LEFT JOIN held USING (dimension, key) GROUP BY ALL
)
SELECT dimension,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
       count(key) FILTER (copies > 1) AS repeated_keys,
       coalesce(any_value(without_row), 0) AS facts_without_row,
       coalesce(any_value(with_many), 0) AS facts_with_many_rows
FROM (VALUES ('songs'), ('artists'), ('users'), ('time')) AS every (dimension)
LEFT JOIN held USING (dimension) LEFT JOIN referred USING (dimension)
GROUP BY dimension
