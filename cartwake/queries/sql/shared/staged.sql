-- The raw rows that pass the staging filter.
SELECT * FROM raw_fields
WHERE event_type IN ('page_view', 'add_to_cart', 'order_placed') AND price > 0
