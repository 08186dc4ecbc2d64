SELECT date_trunc('hour', appended_at) AS hour,
       count(*) - count(reject_reason) AS stored,
       count(reject_reason) AS skipped,
       (20000 * skipped + count(*)) // nullif(2 * count(*), 0) / 100 AS skipped_pct
FROM verdicts
GROUP BY 1
