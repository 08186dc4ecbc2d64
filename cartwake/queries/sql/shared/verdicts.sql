-- Every topic message with its fields and the first rule that it breaks.
WITH members AS (
    SELECT *, list_reverse(json_keys(object)) AS names,
           list_reverse(json_extract_string(object, '$.*')) AS texts
    FROM message_objects
), fields AS (
    SELECT *,
           [name FOR name IN ['event_type', 'price', 'session_id', 'sku', 'timestamp', 'user_id']
                 IF NOT list_contains(names, name)] AS missing_fields,
           texts[list_position(names, 'event_type')] AS event_type,
           texts[list_position(names, 'price')] AS price_text,
           CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(price_text AS DOUBLE) END AS price
    FROM members
)
SELECT *, CASE
    WHEN object IS NULL THEN 'malformed_json'
    WHEN len(missing_fields) > 0 THEN 'missing_fields'
    WHEN (event_type IN ('page_view', 'add_to_cart', 'order_placed')) IS NOT TRUE
        THEN 'unknown_event_type'
    WHEN (abs(price) < 1e15) IS NOT TRUE THEN 'invalid_price'
    WHEN price <= 0 THEN 'non_positive_price'
END AS reject_reason
FROM fields
