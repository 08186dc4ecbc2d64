SELECT hour, events,
       delays[(events * 50 + 99) // 100] AS p50_seconds,
       delays[(events * 95 + 99) // 100] AS p95_seconds,
       delays[(events * 99 + 99) // 100] AS p99_seconds,
       delays[events] AS max_seconds,
       len([delay FOR delay IN delays IF delay < 0]) AS future_events,
       len([delay FOR delay IN delays IF delay > 3600]) AS late_events
FROM (
    SELECT date_trunc('hour', ingested_at) AS hour, count(*) AS events,
           list_sort(list(date_diff('microsecond', event_at, ingested_at) / 1e6)) AS delays
    FROM raw_fields
    WHERE event_at IS NOT NULL
    GROUP BY 1
)
