SELECT event_time, event_type, user_id, session_id, sku,
       CASE WHEN price IS NOT NULL THEN price_text::DECIMAL(20, 2)::DOUBLE END AS price
FROM raw_fields
ORDER BY ingested_at DESC, 1 DESC, 2, 3, 4, 5, 6
LIMIT 20
