WITH checks(table_name, column_name, check_name, failures) AS (
    SELECT 'stg_events', name, 'not_null', value
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT user_id, session_id, event_type, sku, price, event_at FROM staged)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'stg_events', 'event_type', 'accepted_values', count(*)
    FROM staged WHERE event_type NOT IN ('page_view', 'add_to_cart', 'order_placed')
    UNION ALL
    SELECT 'fct_conversion_funnel', unnest(['total_visitors', 'total_adds', 'total_purchases']),
           'not_null', (count(*) = 0)::BIGINT
    FROM staged
    UNION ALL
    SELECT 'fct_conversion_funnel', 'overall_conversion_pct', 'not_null', (count(*) = 0)::BIGINT
    FROM staged WHERE event_type = 'page_view'
)
SELECT *, failures = 0 AS passed FROM checks
