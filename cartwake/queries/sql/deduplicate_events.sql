SELECT user_id, session_id, event_type, sku, price, event_at,
       min(ingested_at) AS ingested_at, count(*) AS copies
FROM history
GROUP BY ALL
