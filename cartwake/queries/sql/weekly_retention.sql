WITH weeks AS (
    SELECT user_id, event_type, date_trunc('week', event_at)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM history
    WHERE user_id IS NOT NULL AND event_at IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'order_placed') AS buyers,
       cohort_size,
       (20000 * active_users + cohort_size) // nullif(2 * cohort_size, 0) / 100 AS retention_pct
FROM weeks
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
