WITH RECURSIVE members AS (
    SELECT DISTINCT user_id, nullif(session_id, '') AS session_id FROM history WHERE user_id <> ''
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other_id
    FROM members a JOIN members b USING (session_id)
), reached(user_id, other_id) AS (
    SELECT user_id, user_id FROM members
    UNION
    SELECT reached.user_id, links.other_id
    FROM reached JOIN links ON links.user_id = reached.other_id
)
SELECT user_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY user_id
