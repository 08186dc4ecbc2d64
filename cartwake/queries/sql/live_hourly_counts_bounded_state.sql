WITH arrivals AS (
    SELECT date_trunc('minute', ingested_at) AS minute, date_trunc('hour', event_at) AS hour,
           event_type,
           CASE WHEN event_at <= ingested_at + INTERVAL 24 HOUR
                THEN least(event_at, ingested_at) END AS reached
    FROM raw_fields
), judged AS (
    SELECT hour, event_type, CASE
        WHEN reached IS NULL THEN 'misdated'
        WHEN hour + INTERVAL 3 HOUR <= max(reached) OVER earlier_minutes THEN 'late'
        WHEN hour + INTERVAL 3 HOUR <= max(reached) OVER () THEN 'final'
        ELSE 'open'
    END AS status
    FROM arrivals
    WINDOW earlier_minutes AS (
        ORDER BY minute RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
)
SELECT hour, event_type, status, count(*) AS event_count FROM judged GROUP BY ALL
