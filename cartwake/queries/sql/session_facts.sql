SELECT session_id, min(user_id) AS user_id, min(event_at) AS started_at, max(event_at) AS ended_at,
       count(*) FILTER (event_type = 'page_view') AS views,
       count(*) FILTER (event_type = 'add_to_cart') AS adds,
       count(*) FILTER (event_type = 'order_placed') AS orders,
       round(sum(if(event_type = 'order_placed', amount, 0)), 2)::DOUBLE AS revenue
FROM history
WHERE session_id IS NOT NULL
GROUP BY session_id
