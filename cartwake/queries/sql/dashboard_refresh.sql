SELECT 'funnel' AS panel, 1::BIGINT AS row_count, count(DISTINCT [user_id])::DOUBLE AS total
FROM raw_fields WHERE event_type = 'page_view'
UNION ALL
SELECT 'hourly', count(DISTINCT (date_trunc('hour', event_at), event_type)), count(*)
FROM raw_fields WHERE event_at >= TIMESTAMP '2025-05-06 18:30:00'
UNION ALL
SELECT 'top_skus', count(*), coalesce(sum(revenue), 0)
FROM (
    SELECT round(coalesce(sum(amount), 0), 2) AS revenue
    FROM raw_fields WHERE event_type = 'order_placed'
    GROUP BY sku ORDER BY revenue DESC LIMIT 10
)
UNION ALL
SELECT 'recent', least(count(*), 20), least(count(*), 20) FROM raw_events
UNION ALL
SELECT 'total_events', 1, count(*) FROM raw_events
