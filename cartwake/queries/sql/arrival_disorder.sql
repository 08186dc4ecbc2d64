WITH lags AS (
    SELECT ingested_at,
           (SELECT date_diff('microsecond', own.event_at, max(other.event_at)) / 1e6
            FROM history other
            WHERE other.session_id = own.session_id
              AND other.ingested_at < own.ingested_at AND other.event_at > own.event_at) AS seconds
    FROM history own
    WHERE session_id IS NOT NULL AND event_at IS NOT NULL
)
SELECT ingested_at::DATE AS ingest_date, count(*) AS events, count(seconds) AS overtaken,
       max(seconds) AS max_lag_seconds
FROM lags
GROUP BY ALL
