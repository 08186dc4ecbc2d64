SELECT date_trunc('hour', event_at) AS hour, event_type, count(*) AS event_count
FROM raw_fields
WHERE event_at >= (SELECT max(ingested_at) FROM raw_fields) - INTERVAL 24 HOUR
GROUP BY ALL
ORDER BY hour, event_type NULLS FIRST
