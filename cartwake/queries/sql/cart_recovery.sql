WITH complete AS (
    FROM history
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND sku IS NOT NULL
      AND event_at IS NOT NULL
), carts AS (
    SELECT DISTINCT ON (user_id, session_id, sku) *
    FROM complete WHERE event_type = 'add_to_cart'
    ORDER BY event_at, price
), judged AS (
    SELECT cart.sku, cart.amount,
           bool_or(bought.session_id = cart.session_id) IS NOT TRUE AS is_abandoned,
           bool_or(bought.session_id <> cart.session_id AND bought.event_at
                   BETWEEN cart.event_at AND cart.event_at + INTERVAL 168 HOUR) AS is_bought_later
    FROM carts cart
    LEFT JOIN complete bought
        ON bought.event_type = 'order_placed'
       AND bought.user_id = cart.user_id AND bought.sku = cart.sku
    GROUP BY cart.user_id, cart.session_id, cart.sku, cart.amount
)
SELECT sku, count(*) AS carts, count(*) FILTER (is_abandoned) AS abandoned,
       count(*) FILTER (is_abandoned AND is_bought_later) AS recovered,
       round(sum(if(is_abandoned, amount, 0)), 2)::DOUBLE AS abandoned_value
FROM judged
GROUP BY sku
