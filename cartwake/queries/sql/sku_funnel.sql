SELECT sku, coalesce(sku IN (SELECT sku FROM price_list), false) AS listed,
       v AS total_visitors, a AS total_adds, o AS total_purchases,
       (20000 * a + v) // nullif(2 * v, 0) / 100 AS page_to_cart_pct,
       (20000 * o + a) // nullif(2 * a, 0) / 100 AS cart_to_order_pct,
       (20000 * o + v) // nullif(2 * v, 0) / 100 AS overall_conversion_pct
FROM (
    SELECT skus.sku,
           count(DISTINCT [user_id]) FILTER (event_type = 'page_view') AS v,
           count(DISTINCT [user_id]) FILTER (event_type = 'add_to_cart') AS a,
           count(DISTINCT [user_id]) FILTER (event_type = 'order_placed') AS o
    FROM (SELECT sku FROM history UNION SELECT sku FROM price_list) skus
    LEFT JOIN history ON history.sku IS NOT DISTINCT FROM skus.sku
    GROUP BY ALL
)
