SELECT is_play, field, count(*) AS row_count, count(*) - count(value) AS nulls,
       count(*) FILTER (value = '') AS empties,
       count(DISTINCT value) AS distinct_values,
       (max(length(value))
       FILTER (field NOT IN ('session_id', 'item_in_session', 'ts', 'length', 'status')))::INT
       AS max_length
FROM (SELECT coalesce(page = 'NextSong', false) AS is_play, COLUMNS(* EXCLUDE (file_date))::VARCHAR
    FROM log_data)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (is_play))))
GROUP BY ALL
