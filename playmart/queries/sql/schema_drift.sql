WITH declared (dataset, declared_type, fields) AS (
    VALUES ('catalog', 'string',
        ['song_id', 'title', 'artist_id', 'artist_name', 'artist_location']),
           ('catalog', 'bigint', ['year', 'num_songs']),
           ('catalog', 'double', ['duration', 'artist_latitude', 'artist_longitude']),
           ('log', 'string',
           ['userId', 'page', 'artist', 'song', 'level', 'firstName', 'lastName', 'gender',
                              'registration', 'location', 'userAgent', 'auth', 'method']),
           ('log', 'bigint', ['sessionId', 'itemInSession', 'ts', 'status']),
           ('log', 'double', ['length'])
), found AS (
    SELECT dataset, file_path, field,
           CASE json_type(doc, field)
               WHEN 'VARCHAR' THEN CASE WHEN (doc ->> field) = ''
               THEN 'empty string' ELSE 'string' END
               WHEN 'UBIGINT' THEN 'bigint'
               WHEN 'OBJECT' THEN 'struct'
               ELSE lower(json_type(doc, field)) END AS found_type
    FROM (
        SELECT 'catalog' AS dataset, file_path, doc, unnest(json_keys(doc)) AS field FROM song_texts
        UNION ALL
        SELECT 'log', file_path, doc, unnest(json_keys(doc)) FROM log_texts
    )
)
SELECT dataset, field, declared_type, found_type,
       CASE WHEN declared_type IS NULL THEN 'undeclared' ELSE 'wrong_type' END AS problem,
       count(*) AS records, min(file_path) AS first_file
FROM found LEFT JOIN (SELECT dataset, declared_type, unnest(fields) AS field
    FROM declared) USING (dataset, field)
WHERE found_type <> 'null'
  AND (declared_type IS NULL
       OR (declared_type = 'bigint' AND found_type <> 'bigint')
       OR (declared_type = 'double' AND found_type NOT IN ('bigint', 'double')))
GROUP BY ALL
