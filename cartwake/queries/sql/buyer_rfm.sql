WITH buyers AS (
    SELECT user_id, max(event_at) AS last_order_at, count(*) AS orders,
           round(sum(amount), 2) AS spent, count(*) OVER () AS n
    FROM history
    WHERE event_type = 'order_placed' AND user_id IS NOT NULL AND event_at IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, last_order_at, orders, spent::DOUBLE AS revenue,
       (1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INT AS money_score
FROM buyers
