WITH bought AS (
    SELECT user_id, sku, count(DISTINCT user_id) OVER () AS n,
           count(*) OVER (PARTITION BY sku) / n AS share
    FROM (SELECT DISTINCT user_id, sku FROM history WHERE event_type = 'order_placed')
    WHERE user_id IS NOT NULL AND sku IS NOT NULL
), found AS (
    SELECT a.sku AS sku_1, b.sku AS sku_2, NULL AS sku_3, a.n, a.share * b.share AS by_chance
    FROM bought a
    JOIN bought b ON b.user_id = a.user_id AND b.sku > a.sku
    UNION ALL
    SELECT a.sku, b.sku, c.sku, a.n, a.share * b.share * c.share
    FROM bought a
    JOIN bought b ON b.user_id = a.user_id AND b.sku > a.sku
    JOIN bought c ON c.user_id = b.user_id AND c.sku > b.sku
)
SELECT sku_1, sku_2, sku_3, count(*) AS buyers, count(*) / n / by_chance AS lift
FROM found
GROUP BY sku_1, sku_2, sku_3, n, by_chance
HAVING count(*) >= greatest(2, ceil(n / 2000))
