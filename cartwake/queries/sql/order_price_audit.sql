SELECT *, CASE WHEN list_price IS NULL THEN 'unlisted'
               WHEN price < list_price THEN 'undercharged'
               ELSE 'overcharged' END AS finding
FROM (
    SELECT session_id, user_id, sku, event_at, price,
           (SELECT entry.price FROM price_list entry
            WHERE entry.sku = history.sku AND valid_from AT TIME ZONE 'UTC' <= event_at
            ORDER BY valid_from DESC, entry.price LIMIT 1) AS list_price
    FROM history
    WHERE event_type = 'order_placed' AND event_at IS NOT NULL
)
WHERE price IS DISTINCT FROM list_price
