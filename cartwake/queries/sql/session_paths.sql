WITH steps AS (
    SELECT session_id, event_type, min(event_at) AS reached_at,
           list_position(['page_view', 'add_to_cart', 'order_placed'], event_type) AS step
    FROM history
    WHERE session_id IS NOT NULL AND event_at IS NOT NULL
    GROUP BY ALL
), paths AS (
    SELECT string_agg(event_type, '>' ORDER BY reached_at, step) AS path, count(*) OVER () AS n
    FROM steps
    GROUP BY session_id
)
SELECT path, count(*) AS sessions, (20000 * count(*) + n) // nullif(2 * n, 0) / 100 AS share_pct
FROM paths
GROUP BY path, n
