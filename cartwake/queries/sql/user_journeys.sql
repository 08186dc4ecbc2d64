SELECT user_id,
       max((event_type = 'page_view')::INT) AS saw_page,
       max((event_type = 'add_to_cart')::INT) AS added_to_cart,
       max((event_type = 'order_placed')::INT) AS purchased
FROM history
GROUP BY user_id
