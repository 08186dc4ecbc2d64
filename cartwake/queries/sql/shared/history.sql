-- The usable rows of the typed history, with times in UTC.
SELECT user_id, session_id, event_type, sku, price,
       price::VARCHAR::DECIMAL(28, 6) AS amount,
       event_at AT TIME ZONE 'UTC' AS event_at,
       ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM event_history
WHERE event_type IN ('page_view', 'add_to_cart', 'order_placed')
  AND isfinite(price) AND price > 0 AND price < 1e15
