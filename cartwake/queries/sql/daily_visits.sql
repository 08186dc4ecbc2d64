WITH pauses AS (
    SELECT *, event_at - lag(event_at) OVER (PARTITION BY user_id ORDER BY event_at) AS pause
    FROM history
    WHERE user_id IS NOT NULL AND event_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY event_at) AS visit
    FROM pauses
), visits AS (
    SELECT min(event_at)::DATE AS visit_date, epoch(max(event_at) - min(event_at)) AS seconds,
           bool_or(event_type = 'order_placed') AS bought
    FROM numbered
    GROUP BY user_id, visit
)
SELECT visit_date, count(*) AS visits, count(*) FILTER (seconds = 0 AND NOT bought) AS bounces,
       count(*) FILTER (bought) AS buying_visits, avg(seconds) AS mean_seconds
FROM visits
GROUP BY ALL
