SELECT user_id, session_id, event_type, sku, price, event_at, ingested_at FROM staged
