SELECT DISTINCT session_id, sku, seen.event_at AS viewed_at, bought.event_at AS ordered_at,
       date_diff('microsecond', seen.event_at, bought.event_at) / 1e6 AS seconds
FROM history seen
JOIN history bought USING (session_id, sku)
WHERE seen.event_type = 'page_view' AND bought.event_type = 'order_placed'
  AND bought.event_at BETWEEN seen.event_at AND seen.event_at + INTERVAL 30 MINUTE
