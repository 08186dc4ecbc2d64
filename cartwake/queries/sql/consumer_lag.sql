WITH positions AS (
    SELECT DISTINCT ON (group_id, partition_id) group_id, partition_id, next_offset
    FROM offset_commits
    ORDER BY committed_at DESC, next_offset DESC
), judged AS (
    SELECT *, next_offset IS NULL OR message_offset >= next_offset AS is_unread
    FROM topic_messages
    CROSS JOIN (SELECT DISTINCT group_id FROM offset_commits)
    LEFT JOIN positions USING (group_id, partition_id)
)
SELECT group_id, partition_id, next_offset, count(*) FILTER (is_unread) AS unread,
       min(appended_at AT TIME ZONE 'UTC') FILTER (is_unread) AS oldest_unread_at
FROM judged
GROUP BY ALL
