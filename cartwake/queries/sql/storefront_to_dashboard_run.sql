WITH totals AS (
    SELECT count(*) AS n,
           count(DISTINCT [user_id]) FILTER (event_type = 'page_view') AS v,
           count(DISTINCT [user_id]) FILTER (event_type = 'add_to_cart') AS a,
           count(DISTINCT [user_id]) FILTER (event_type = 'order_placed') AS o
    FROM sent_events
    WHERE event_type IN ('page_view', 'add_to_cart', 'order_placed') AND price > 0 AND price < 1e15
)
SELECT tiles.*
FROM totals, (VALUES
    (1, 'Total Events', format('{:,}', n), NULL),
    (2, 'Unique Visitors', format('{:,}', v), NULL),
    (3, 'Add to Cart', format('{:,}', a),
        ((20000 * a + v) // nullif(2 * v, 0) / 100) || '% of visitors'),
    (4, 'Orders', format('{:,}', o), ((20000 * o + a) // nullif(2 * a, 0) / 100) || '% of carts'),
    (5, 'Overall Conversion', ((20000 * o + v) // nullif(2 * v, 0) / 100) || '%', NULL)
) AS tiles (place, tile, value_label, delta_label)
