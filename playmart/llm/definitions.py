"""Reference implementations of the corpus queries in DuckDB SQL, used by the tests."""

DEDUPLICATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS place,
           unnest([array_to_string(words[first:first + 12], ' ')
                   FOR first IN range(1, len(words) - 11)]) AS passage
    FROM texts
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(if(len(words) < 200, 'A', ''),
                  if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS bad
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter, contains(fails, letter) AS failing,
           list_has_any(regexp_extract_all(fails, '.'),
                        regexp_extract_all(left(filter_order, step - 1), '.')) AS gone
    FROM judged, steps
), counts AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT gone AND NOT failing) AS kept,
           count(*) FILTER (NOT gone AND failing) AS removed,
           count(*) FILTER (gone AND failing) AS redundant,
           count(*) FILTER (fails = letter) AS unique_fails,
           count(*) FILTER (NOT gone AND failing AND good) AS good_lost,
           count(*) FILTER (NOT gone AND failing AND bad) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS filter
FROM counts
"""
