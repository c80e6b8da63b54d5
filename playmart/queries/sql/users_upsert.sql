WITH stored AS (
    SELECT * FROM ranked_plays WHERE file_date < DATE '2025-01-01'
    QUALIFY recency = min(recency) OVER (PARTITION BY user_id)
)
SELECT user_id, merged.first_name, merged.last_name, merged.gender, merged.level,
       CASE WHEN stored.recency IS NULL THEN 'inserted'
            WHEN (stored.first_name, stored.last_name, stored.gender, stored.level)
                 IS NOT DISTINCT FROM (merged.first_name, merged.last_name, merged.gender,
                     merged.level) THEN 'unchanged'
            ELSE 'updated' END AS change
FROM ranked_plays AS merged LEFT JOIN stored USING (user_id)
WHERE merged.recency = 1
