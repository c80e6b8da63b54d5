WITH months AS (
    SELECT file_month, row_number() OVER (ORDER BY file_month) - 1 AS revision
    FROM (SELECT DISTINCT date_trunc('month', file_date) AS file_month FROM plays)
), winners AS (
    -- The plays that are a user's latest once their month has been merged.
    SELECT *, (first_name, last_name, gender, level) AS details
    FROM ranked_plays JOIN months ON file_month = date_trunc('month', file_date)
    QUALIFY recency = min(recency) OVER (PARTITION BY user_id ORDER BY revision)
)
SELECT user_id, first_name, last_name, gender, level,
       CASE WHEN lag(revision) OVER history IS NULL THEN 'inserted'
            WHEN lag(details) OVER history IS DISTINCT FROM details THEN 'updated' END AS change,
       revision
FROM winners
WINDOW history AS (PARTITION BY user_id ORDER BY revision)
QUALIFY change IS NOT NULL
