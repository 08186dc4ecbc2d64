WITH arrivals AS (
    SELECT event_at::DATE AS event_date, ingested_at - (event_date + INTERVAL 1 DAY) AS after_close
    FROM history
    WHERE event_at IS NOT NULL
)
SELECT event_date, count(*) AS events,
       count(*) FILTER (after_close >= INTERVAL 0 HOUR) AS missing_after_0h,
       count(*) FILTER (after_close >= INTERVAL 6 HOUR) AS missing_after_6h,
       count(*) FILTER (after_close >= INTERVAL 24 HOUR) AS missing_after_24h
FROM arrivals
GROUP BY ALL
