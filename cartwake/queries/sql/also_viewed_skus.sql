WITH viewed AS (
    SELECT user_id, sku, count(*) OVER (PARTITION BY sku) AS audience
    FROM history
    WHERE event_type = 'page_view' AND user_id IS NOT NULL AND sku IS NOT NULL
    GROUP BY user_id, sku
), pairs AS (
    SELECT a.sku, b.sku AS other_sku, count(*) AS shared_users,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM viewed a
    JOIN viewed b ON a.user_id = b.user_id AND a.sku <> b.sku
    GROUP BY a.sku, b.sku, a.audience, b.audience
    HAVING count(*) >= 2
)
SELECT sku, row_number() OVER (PARTITION BY sku ORDER BY similarity DESC, other_sku)::INT AS place,
       other_sku, shared_users, similarity
FROM pairs
QUALIFY place <= 5
