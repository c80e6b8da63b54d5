SELECT day, count(*) AS sessions, count(*) FILTER (len(holes) > 0) AS incomplete_sessions,
       sum(len(items))::BIGINT AS received_events, sum(len(holes))::BIGINT AS lost_events
FROM (
    SELECT day, items, [n FOR n IN range(list_max(items)) IF n NOT IN items] AS holes
    FROM (
        SELECT epoch_ms(min(ts))::DATE AS day, list(DISTINCT item_in_session) AS items
        FROM log_data WHERE session_id IS NOT NULL AND item_in_session >= 0 GROUP BY session_id
    )
)
GROUP BY day
