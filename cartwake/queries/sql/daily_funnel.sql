SELECT event_date, v AS total_visitors, a AS total_adds, o AS total_purchases,
       (20000 * a + v) // nullif(2 * v, 0) / 100 AS page_to_cart_pct,
       (20000 * o + a) // nullif(2 * a, 0) / 100 AS cart_to_order_pct,
       (20000 * o + v) // nullif(2 * v, 0) / 100 AS overall_conversion_pct
FROM (
    SELECT event_at::DATE AS event_date,
           count(DISTINCT [user_id]) FILTER (event_type = 'page_view') AS v,
           count(DISTINCT [user_id]) FILTER (event_type = 'add_to_cart') AS a,
           count(DISTINCT [user_id]) FILTER (event_type = 'order_placed') AS o
    FROM history
    GROUP BY ALL
)
