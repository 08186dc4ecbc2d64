WITH positions AS (
    SELECT DISTINCT ON (group_id, partition_id) group_id, partition_id, next_offset
    FROM offset_commits
    ORDER BY committed_at DESC, next_offset DESC
), judged AS (
    SELECT *, next_offset IS NULL OR message_offset >= next_offset AS is_read
    FROM verdicts
    LEFT JOIN (FROM positions WHERE group_id = 'raw-writer') USING (partition_id)
)
SELECT partition_id, next_offset AS start_offset,
       count(*) FILTER (is_read AND reject_reason IS NULL) AS stored,
       count(reject_reason) FILTER (is_read) AS skipped,
       max(message_offset) FILTER (is_read) AS last_offset
FROM judged
GROUP BY ALL
