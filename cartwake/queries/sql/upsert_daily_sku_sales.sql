SELECT event_at::DATE AS sale_date, sku, count(*) AS orders,
       round(sum(amount), 2)::DOUBLE AS revenue,
       CASE WHEN bool_and(is_old) THEN 'unchanged'
            WHEN bool_or(is_old) THEN 'updated'
            ELSE 'inserted' END AS change
FROM (
    SELECT event_type, event_at, sku, amount, true AS is_old FROM history
    UNION ALL
    SELECT event_type, event_at, sku, amount, false FROM staged
)
WHERE event_type = 'order_placed' AND event_at IS NOT NULL
GROUP BY ALL
