SELECT file_path,
       count(*) AS lines,
       count(*) FILTER (parsed_events.raw_json IS NULL) AS blank_lines,
       count(*) FILTER (fault = 'malformed') AS malformed_lines,
       count(parsed_events.raw_json)
       FILTER (fault IS DISTINCT FROM 'malformed' AND page IS DISTINCT
       FROM 'NextSong') AS other_events,
       count(records) AS matched_plays,
       count(*) FILTER (page = 'NextSong' AND records IS NULL) AS unmatched_plays,
       coalesce(sum(records), 0)::BIGINT AS songplay_rows
FROM log_lines
LEFT JOIN parsed_events USING (file_path, line_no)
LEFT JOIN (SELECT artist_name, title, 'NextSong' AS play_page, count(*) AS records FROM parsed_songs
    GROUP BY ALL)
       ON page = play_page AND artist = artist_name AND song = title
GROUP BY file_path
