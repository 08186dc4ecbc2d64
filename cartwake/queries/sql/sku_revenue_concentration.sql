WITH revenues AS (
    SELECT sku, round(sum(amount), 2) AS earned
    FROM history
    WHERE event_type = 'order_placed' AND sku IS NOT NULL
    GROUP BY sku
)
SELECT sku, (row_number() OVER best_first)::INT AS place, earned::DOUBLE AS revenue,
       earned::DOUBLE / nullif(sum(earned) OVER (), 0) AS share,
       (sum(earned) OVER best_first)::DOUBLE / nullif(sum(earned) OVER (), 0) AS cumulative_share
FROM revenues
WINDOW best_first AS (ORDER BY earned DESC, sku)
