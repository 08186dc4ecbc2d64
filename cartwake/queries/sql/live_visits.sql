WITH marked AS (
    SELECT *, event_at > lag(event_at) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM history
    WHERE user_id IS NOT NULL AND event_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_at) AS visit
    FROM marked
)
SELECT user_id, min(event_at) AS started_at, max(event_at) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'order_placed') AS orders
FROM numbered
GROUP BY user_id, visit
