WITH positions AS (
    SELECT DISTINCT ON (partition_id) partition_id, next_offset AS first_offset
    FROM offset_commits
    WHERE group_id = 'raw-writer'
    ORDER BY committed_at DESC, next_offset DESC
), timed AS (
    SELECT *, max(appended_at AT TIME ZONE 'UTC')
                  FILTER (first_offset IS NULL OR message_offset >= first_offset)
                  OVER (PARTITION BY partition_id ORDER BY message_offset) AS latest_so_far
    FROM topic_messages
    LEFT JOIN positions USING (partition_id)
    JOIN (SELECT partition_id, message_offset, reject_reason FROM verdicts)
        USING (partition_id, message_offset)
), dealt AS (
    SELECT *, 1 + (latest_so_far >= '2025-05-09')::INT + (latest_so_far >= '2025-05-10')::INT AS turn
    FROM timed
)
SELECT run, partition_id,
       count(*) FILTER (turn = run AND reject_reason IS NULL) AS stored,
       count(reject_reason) FILTER (turn = run) AS skipped,
       coalesce(max(message_offset + 1) FILTER (turn <= run), max(first_offset)) AS next_offset,
       count(*) FILTER (turn > run) AS unread
FROM dealt, (VALUES (1), (2), (3)) AS runs (run)
GROUP BY ALL
