SELECT partition_id, message_offset, reject_reason FROM verdicts
