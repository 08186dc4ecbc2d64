SELECT date_trunc('hour', event_at) AS hour, event_type, count(*) AS event_count
FROM raw_fields
WHERE event_at >= TIMESTAMP '2025-05-07 18:30:00' - INTERVAL 24 HOUR
GROUP BY ALL
ORDER BY hour, event_type NULLS FIRST
