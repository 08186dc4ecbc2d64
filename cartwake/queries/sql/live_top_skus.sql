SELECT sku, count(*) AS orders, round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue
FROM raw_fields
WHERE event_type = 'order_placed'
GROUP BY sku
ORDER BY revenue DESC, sku NULLS FIRST
LIMIT 10
