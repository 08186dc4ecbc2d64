SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY views DESC, sku)::INT AS place,
       sku, views
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_at) - to_minutes(earlier) AS window_start,
           sku, count(*) AS views
    FROM raw_fields, unnest([0, 15, 30, 45]) offsets(earlier)
    WHERE event_type = 'page_view' AND sku IS NOT NULL AND event_at IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
