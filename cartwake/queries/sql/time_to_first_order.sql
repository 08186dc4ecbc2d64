WITH users AS (
    SELECT min(ingested_at)::DATE AS first_day, date_trunc('week', first_day)::DATE AS cohort_week,
           (min(ingested_at) FILTER (event_type = 'order_placed'))::DATE AS order_day,
           coalesce(order_day, (SELECT max(ingested_at)::DATE FROM history)) - first_day AS days
    FROM history
    WHERE user_id IS NOT NULL
    GROUP BY user_id
), steps AS (
    SELECT cohort_week, step.days::INT AS days, count(*) AS waiting_users,
           count(order_day) FILTER (users.days = step.days) AS first_orders
    FROM (SELECT DISTINCT cohort_week, days FROM users) AS step JOIN users USING (cohort_week)
    WHERE users.days >= step.days
    GROUP BY cohort_week, step.days
)
SELECT *, 1 - product(1 - first_orders / waiting_users)
                  OVER (PARTITION BY cohort_week ORDER BY days) AS ordered_share
FROM steps
