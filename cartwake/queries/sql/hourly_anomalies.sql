WITH counts AS (
    SELECT date_trunc('hour', event_at) AS hour, event_type, count(*) AS n FROM history GROUP BY ALL
), hours AS (
    SELECT unnest(range(min(day) + INTERVAL 14 DAY, max(day) + INTERVAL 1 DAY, INTERVAL 1 HOUR))
           AS hour
    FROM (SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS day FROM event_history)
), compared AS (
    SELECT hours.hour, types.event_type, days_back, coalesce(n, 0) AS n
    FROM hours
    CROSS JOIN unnest(['page_view', 'add_to_cart', 'order_placed']) types(event_type)
    CROSS JOIN range(15) back(days_back)
    LEFT JOIN counts
        ON counts.hour = hours.hour - to_days(days_back::INT)
       AND counts.event_type = types.event_type
)
SELECT hour, event_type, max(n) FILTER (days_back = 0) AS event_count,
       avg(n) FILTER (days_back > 0) AS expected,
       (event_count - expected) / nullif(stddev_samp(n) FILTER (days_back > 0), 0) AS z_score
FROM compared
GROUP BY hour, event_type
