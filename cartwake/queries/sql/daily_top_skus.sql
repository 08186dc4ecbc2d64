WITH sales AS (
    SELECT event_at::DATE AS sale_date, sku, count(*) AS orders, round(sum(amount), 2) AS revenue
    FROM history
    WHERE event_type = 'order_placed' AND sku IS NOT NULL AND event_at IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sale_date ORDER BY revenue DESC, sku)::INT AS place
    FROM sales
)
SELECT day.sale_date, day.place, day.sku, day.orders, day.revenue::DOUBLE AS revenue,
       day_before.place AS previous_place
FROM ranked AS day
LEFT JOIN ranked day_before ON day_before.sku = day.sku AND day_before.sale_date = day.sale_date - 1
WHERE day.place <= 10
