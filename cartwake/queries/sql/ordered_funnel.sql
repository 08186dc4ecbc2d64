SELECT v AS total_visitors, a AS total_adds, o AS total_purchases,
       (20000 * a + v) // nullif(2 * v, 0) / 100 AS page_to_cart_pct,
       (20000 * o + a) // nullif(2 * a, 0) / 100 AS cart_to_order_pct,
       (20000 * o + v) // nullif(2 * v, 0) / 100 AS overall_conversion_pct
FROM (
    SELECT count(DISTINCT seen.user_id) AS v, count(DISTINCT added.user_id) AS a,
           count(DISTINCT bought.user_id) AS o
    FROM history seen
    LEFT JOIN history added
        ON added.event_type = 'add_to_cart'
       AND added.user_id = seen.user_id AND added.sku = seen.sku
       AND added.event_at BETWEEN seen.event_at AND seen.event_at + INTERVAL 24 HOUR
    LEFT JOIN history bought
        ON bought.event_type = 'order_placed'
       AND bought.user_id = added.user_id AND bought.sku = added.sku
       AND bought.event_at BETWEEN added.event_at AND seen.event_at + INTERVAL 24 HOUR
    WHERE seen.event_type = 'page_view' AND seen.sku IS NOT NULL AND seen.event_at IS NOT NULL
)
