WITH paces AS (
    SELECT user_id, event_at, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_at)
        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS pace
    FROM (SELECT DISTINCT user_id, session_id, event_type, sku, event_at FROM history)
    WHERE user_id IS NOT NULL AND event_at IS NOT NULL
)
SELECT user_id, count(*) AS events, max(pace) AS peak_events,
       first(event_at ORDER BY pace DESC, event_at) AS peak_at
FROM paces
GROUP BY user_id
HAVING max(pace) >= 10
