WITH distinct_sent AS (
    SELECT DISTINCT [event_type, user_id, session_id, sku] AS ids,
           event_at AT TIME ZONE 'UTC' AS sent_at
    FROM sent_events
    WHERE event_at IS NOT NULL
), matched AS (
    SELECT sent_at, count(ingested_at) AS copies
    FROM distinct_sent
    LEFT JOIN raw_fields
        ON event_at = sent_at AND [event_type, user_id, session_id, sku] IS NOT DISTINCT FROM ids
    GROUP BY ids, sent_at
)
SELECT sent_at::DATE AS event_date, count(*) AS sent,
       count(*) FILTER (copies = 0) AS missing,
       count(*) FILTER (copies = 1) AS stored_once,
       count(*) FILTER (copies > 1) AS stored_repeatedly
FROM matched
GROUP BY ALL
