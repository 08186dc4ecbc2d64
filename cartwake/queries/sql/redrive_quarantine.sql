SELECT partition_id, message_offset, lower(trim(event_type, ' ')) AS event_type,
       texts[coalesce(list_position(names, 'sku'), list_position(names, 'product_id'))] AS sku,
       price
FROM verdicts
WHERE reject_reason <> 'malformed_json'
  AND (missing_fields = [] OR missing_fields = ['sku'] AND 'product_id' IN names)
  AND lower(trim(event_type, ' ')) IN ('page_view', 'add_to_cart', 'order_placed')
  AND price > 0 AND price < 1e15
