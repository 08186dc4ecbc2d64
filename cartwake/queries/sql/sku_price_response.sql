WITH observed AS (
    SELECT sku, ln(min(price) FILTER (event_type = 'page_view')) AS x,
           max((event_type = 'add_to_cart')::INT) AS y
    FROM history
    WHERE session_id IS NOT NULL AND sku IS NOT NULL
    GROUP BY session_id, sku
)
SELECT sku, count(*) AS observations, avg(y) AS add_rate,
       if(abs(regr_slope(y, x)) < 1e-9, 0, regr_slope(y, x)) AS slope
FROM observed
WHERE x IS NOT NULL
GROUP BY sku
HAVING count(*) >= 20 AND max(x) - min(x) > 0.01
