WITH gaps AS (
    SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS stopped, ingested_at AS resumed
    FROM event_history
    QUALIFY resumed > stopped + INTERVAL 15 MINUTE
)
SELECT stopped AT TIME ZONE 'UTC' AS gap_start, resumed AT TIME ZONE 'UTC' AS gap_end,
       date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds,
       (SELECT count(*) FROM event_history
        WHERE event_at > stopped AND event_at < resumed AND ingested_at >= resumed) AS backlog
FROM gaps
