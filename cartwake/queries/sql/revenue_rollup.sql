SELECT ['week_sku', 'week', 'sku', 'total'][grouping(week_start, sku) + 1] AS grain,
       week_start, sku, count(*) AS orders, count(DISTINCT [user_id]) AS buyers,
       round(sum(amount), 2)::DOUBLE AS revenue
FROM (SELECT *, date_trunc('week', event_at)::DATE AS week_start FROM history)
WHERE event_type = 'order_placed'
GROUP BY CUBE (week_start, sku)
HAVING count(*) > 0
