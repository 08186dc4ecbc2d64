WITH sessions AS (
    SELECT user_id, session_id, min(event_at)::DATE AS day, list(event_type) AS steps
    FROM history
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_at IS NOT NULL
    GROUP BY ALL
), kinds AS (
    SELECT if(day = min(day) OVER (PARTITION BY user_id), 'new', 'returning') AS visitor_kind, steps
    FROM sessions
)
SELECT *,
       (20000 * added + viewed) // nullif(2 * viewed, 0) / 100 AS page_to_cart_pct,
       (20000 * ordered + added) // nullif(2 * added, 0) / 100 AS cart_to_order_pct,
       (20000 * ordered + viewed) // nullif(2 * viewed, 0) / 100 AS overall_conversion_pct
FROM (
    SELECT visitor_kind, count(*) AS sessions,
           count(*) FILTER ('page_view' IN steps) AS viewed,
           count(*) FILTER ('add_to_cart' IN steps) AS added,
           count(*) FILTER ('order_placed' IN steps) AS ordered
    FROM kinds GROUP BY ALL
)
