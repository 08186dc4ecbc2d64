WITH days AS (
    SELECT DISTINCT ON (sku, day) sku, event_at::DATE AS day, price
    FROM history
    WHERE sku IS NOT NULL AND event_at IS NOT NULL
    GROUP BY sku, day, price
    ORDER BY count(*) DESC, price
), starts AS (
    SELECT sku, day AS valid_from, price FROM days
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY sku ORDER BY day)
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY sku ORDER BY valid_from) AS valid_to FROM starts
)
SELECT sku, valid_from, valid_to, periods.price, count(*) AS days_seen
FROM periods
JOIN days USING (sku)
WHERE day >= valid_from AND (valid_to IS NULL OR day < valid_to)
GROUP BY ALL
