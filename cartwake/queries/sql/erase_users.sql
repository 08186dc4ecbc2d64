WITH verdict_per_user AS (
    SELECT DISTINCT ON (user_id) user_id, verdict
    FROM user_reviews
    WHERE verdict IN ('automated', 'human')
    ORDER BY reviewed_at DESC, review_id DESC
), stored AS (
    SELECT 'raw_events' AS table_name, user_id, ingested_at FROM raw_fields
    UNION ALL
    SELECT 'event_history', user_id, ingested_at AT TIME ZONE 'UTC' FROM event_history
)
SELECT table_name, ingested_at::DATE AS ingest_date,
       count(*) FILTER (verdict = 'automated') AS erased,
       count(*) FILTER (verdict IS DISTINCT FROM 'automated') AS kept,
       count(DISTINCT user_id) FILTER (verdict IS DISTINCT FROM 'automated') AS kept_users
FROM stored LEFT JOIN verdict_per_user USING (user_id)
GROUP BY ALL
