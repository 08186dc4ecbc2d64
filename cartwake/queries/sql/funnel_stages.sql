WITH steps AS (
    SELECT step_order, step,
           (SELECT count(DISTINCT [user_id]) FILTER (event_type = step_type)
            FROM raw_fields HAVING count(*) > 0) AS users
    FROM (VALUES (1, 'Page View', 'page_view'), (2, 'Add to Cart', 'add_to_cart'),
                 (3, 'Order Placed', 'order_placed')) named(step_order, step, step_type)
)
SELECT step_order, step, users,
       (20000 * users + visitors) // nullif(2 * visitors, 0) / 100 AS pct_of_first
FROM steps, (SELECT users AS visitors FROM steps WHERE step_order = 1)
