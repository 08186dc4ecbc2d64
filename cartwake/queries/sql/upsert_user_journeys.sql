SELECT user_id,
       max((event_type = 'page_view')::INT) AS saw_page,
       max((event_type = 'add_to_cart')::INT) AS added_to_cart,
       max((event_type = 'order_placed')::INT) AS purchased,
       CASE WHEN NOT bool_or(is_old) THEN 'inserted'
            WHEN count(DISTINCT event_type) > count(DISTINCT event_type) FILTER (is_old)
                THEN 'updated'
            ELSE 'unchanged' END AS change
FROM (
    SELECT user_id, event_type, true AS is_old FROM history
    UNION ALL
    SELECT user_id, event_type, false FROM staged
)
GROUP BY user_id
