SELECT session_id, previous + 1 AS first_item, item - 1 AS last_item,
       item - previous - 1 AS lost_events, sent_after, sent_before
FROM (
    SELECT session_id, item, lag(item, 1, -1) OVER in_order AS previous,
           lag(sent) OVER in_order AS sent_after, sent AS sent_before
    FROM (
        SELECT session_id, item_in_session AS item, epoch_ms(min(ts)) AS sent
        FROM log_feed WHERE session_id IS NOT NULL AND item_in_session >= 0 GROUP BY ALL
    )
    WINDOW in_order AS (PARTITION BY session_id ORDER BY item)
)
WHERE item > previous + 1
