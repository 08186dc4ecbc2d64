-- Every raw row's top-level fields. The lists are reversed, so a repeated key gives its last value.
WITH objects AS (
    SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at,
           CASE WHEN json_valid(event_json) AND regexp_matches(event_json, '^\s*\{')
               -- DuckDB's reader also takes NaN, infinity and trailing commas.
               AND NOT regexp_matches(
                   regexp_replace(event_json, '"([^"\\]|\\.)*"', '""', 'g'),
                   '(?i)nan|inf|,\s*[\]}]')
           THEN event_json END AS object
    FROM raw_events
), members AS (
    SELECT ingested_at, list_reverse(json_keys(object)) AS names,
           list_reverse(json_extract_string(object, '$.*')) AS texts
    FROM objects
), fields AS (
    SELECT ingested_at,
           texts[list_position(names, 'user_id')] AS user_id,
           texts[list_position(names, 'session_id')] AS session_id,
           texts[list_position(names, 'event_type')] AS event_type,
           texts[list_position(names, 'sku')] AS sku,
           texts[list_position(names, 'price')] AS price_text,
           texts[list_position(names, 'timestamp')] AS event_time
    FROM members
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(price_text AS DOUBLE) END AS number,
           regexp_extract(
               event_time,
               '^(\d{4})-?(\d\d)-?(\d\d)[T ]([01]\d|2[0-3])'
                   || '(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?$',
               ['year', 'month', 'day', 'hour', 'minute', 'second', 'fraction', 'zone']) AS t
    FROM fields
)
SELECT * EXCLUDE (number, t),
       CASE WHEN abs(number) < 1e15 THEN number END AS price,
       price::VARCHAR::DECIMAL(28, 6) AS amount,
       try_cast(
           format('{}-{}-{}T{}:{:0>2}:{:0>2}.{}0{}', t.year, t.month, t.day, t.hour, t.minute,
                  t.second, t.fraction, if(t.zone = '', 'Z', t.zone))
           AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_at
FROM parsed
