WITH carts AS (
    SELECT DISTINCT ON (session_id) session_id, user_id, sku, price, event_at AS added_at
    FROM history
    WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL AND event_at IS NOT NULL
    ORDER BY event_at, price, sku NULLS LAST, user_id NULLS LAST
)
SELECT * FROM carts
WHERE added_at + INTERVAL 30 MINUTE
      < (SELECT max(ingested_at) AT TIME ZONE 'UTC' FROM event_history)
  AND NOT EXISTS (
    FROM history
    WHERE event_type = 'order_placed' AND session_id = carts.session_id
      AND event_at BETWEEN added_at AND added_at + INTERVAL 30 MINUTE
)
