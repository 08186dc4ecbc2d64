SELECT partition_id, message_offset, appended_at, reject_reason, missing_fields,
       text AS payload_text
FROM verdicts
WHERE reject_reason IS NOT NULL
