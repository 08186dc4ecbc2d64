WITH credited AS (
    SELECT sku, amount,
           (SELECT seen.sku FROM history seen
            WHERE seen.event_type = 'page_view' AND seen.sku IS NOT NULL
              AND seen.user_id = bought.user_id
              AND seen.event_at BETWEEN bought.event_at - INTERVAL 24 HOUR AND bought.event_at
            ORDER BY seen.event_at, seen.sku LIMIT 1) AS entry_sku
    FROM history bought
    WHERE event_type = 'order_placed'
      AND user_id IS NOT NULL AND sku IS NOT NULL AND event_at IS NOT NULL
)
SELECT entry_sku, count(*) AS orders, count(*) FILTER (sku = entry_sku) AS same_sku_orders,
       round(sum(amount), 2)::DOUBLE AS revenue
FROM credited
GROUP BY entry_sku
