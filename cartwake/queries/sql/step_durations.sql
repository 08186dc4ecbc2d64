WITH sessions AS (
    SELECT min(event_at) FILTER (event_type = 'page_view') AS viewed,
           min(event_at) FILTER (event_type = 'add_to_cart') AS added,
           min(event_at) FILTER (event_type = 'order_placed') AS ordered
    FROM history
    WHERE session_id IS NOT NULL
    GROUP BY session_id
), spans(transition, began, ended) AS (
    SELECT 'view_to_cart', viewed, added FROM sessions
    UNION ALL SELECT 'cart_to_order', added, ordered FROM sessions
    UNION ALL SELECT 'view_to_order', viewed, ordered FROM sessions
)
SELECT transition, count(*) AS sessions, avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 90 + 99) // 100] AS p90_seconds
FROM (SELECT transition, date_diff('microsecond', began, ended) / 1e6 AS seconds FROM spans)
WHERE seconds >= 0
GROUP BY transition
