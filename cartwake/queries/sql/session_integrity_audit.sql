WITH sessions AS (
    SELECT session_id, count(DISTINCT user_id) > 1 AS mixed_users,
           count(DISTINCT sku) > 1 AS mixed_skus, count(DISTINCT price) > 1 AS mixed_prices,
           list(event_type) AS steps,
           min(event_at) FILTER (event_type = 'page_view') AS viewed,
           min(event_at) FILTER (event_type = 'add_to_cart') AS added,
           min(event_at) FILTER (event_type = 'order_placed') AS ordered
    FROM history
    WHERE session_id IS NOT NULL
    GROUP BY session_id
)
SELECT session_id, mixed_users, mixed_skus, mixed_prices,
       'page_view' NOT IN steps OR 'order_placed' IN steps AND 'add_to_cart' NOT IN steps
           AS missing_step,
       (added < viewed OR ordered < viewed OR ordered < added) IS TRUE AS out_of_order
FROM sessions
WHERE mixed_users OR mixed_skus OR mixed_prices OR missing_step OR out_of_order
