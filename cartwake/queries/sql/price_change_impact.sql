WITH entries AS (
    SELECT sku, valid_from AS changed_at,
           lag(min(price)) OVER (PARTITION BY sku ORDER BY valid_from) AS old_price,
           min(price) AS new_price
    FROM (SELECT sku, price, valid_from AT TIME ZONE 'UTC' AS valid_from FROM price_list)
    GROUP BY sku, valid_from
), observed AS (
    SELECT min(ingested_at) AS opened_at, max(ingested_at) AS closed_at FROM history
), counted AS (
    SELECT entries.*,
           count(*) FILTER (event_type = 'page_view' AND event_at < changed_at) AS views_before,
           count(*) FILTER (event_type = 'order_placed' AND event_at < changed_at) AS orders_before,
           count(*) FILTER (event_type = 'page_view' AND event_at >= changed_at) AS views_after,
           count(*) FILTER (event_type = 'order_placed' AND event_at >= changed_at) AS orders_after,
           coalesce(epoch_us(opened_at) - epoch_us(changed_at), 0) / 86400e6 AS opened,
           coalesce(epoch_us(closed_at) - epoch_us(changed_at), 0) / 86400e6 AS closed
    FROM entries CROSS JOIN observed LEFT JOIN history ON history.sku = entries.sku
        AND event_at >= changed_at - INTERVAL 7 DAY AND event_at < changed_at + INTERVAL 7 DAY
        AND event_at BETWEEN opened_at AND closed_at
    WHERE old_price != new_price
    GROUP BY ALL
)
SELECT sku, changed_at, old_price, new_price,
       greatest(least(closed, 0) - greatest(opened, -7), 0) AS days_before,
       if(days_before > 0, views_before, NULL) AS views_before,
       if(days_before > 0, orders_before, NULL) AS orders_before,
       greatest(least(closed, 7) - greatest(opened, 0), 0) AS days_after,
       if(days_after > 0, views_after, NULL) AS views_after,
       if(days_after > 0, orders_after, NULL) AS orders_after
FROM counted
