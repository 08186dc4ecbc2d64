WITH members AS (
    SELECT appended_at, member.key AS field_name, member.type
    FROM message_objects, json_each(object) member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY partition_id, message_offset, member.key)
)
SELECT field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
            ELSE 'number' END AS json_type,
       count(*) AS messages, min(appended_at) AS first_seen, max(appended_at) AS last_seen,
       field_name IN ('event_type', 'user_id', 'session_id', 'sku', 'price', 'timestamp')
           AS required
FROM members
GROUP BY ALL
