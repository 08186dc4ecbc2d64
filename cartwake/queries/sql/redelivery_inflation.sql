WITH orders AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, session_id, sku, price, event_at) AS copy
    FROM history
    WHERE event_type = 'order_placed' AND event_at IS NOT NULL
)
SELECT event_at::DATE AS sale_date,
       count(*) FILTER (copy = 1) AS orders,
       round(sum(amount) FILTER (copy = 1), 2)::DOUBLE AS revenue,
       count(*) FILTER (copy > 1) AS extra_orders,
       round(coalesce(sum(amount) FILTER (copy > 1), 0), 2)::DOUBLE AS extra_revenue
FROM orders
GROUP BY ALL
