-- Every topic message with its text, and that text again as `object` if it is one JSON object.
SELECT partition_id, message_offset, appended_at AT TIME ZONE 'UTC' AS appended_at, payload, text,
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
           -- DuckDB's reader also takes NaN, infinity and trailing commas.
           AND NOT regexp_matches(
               regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
       THEN text END AS object
FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)
