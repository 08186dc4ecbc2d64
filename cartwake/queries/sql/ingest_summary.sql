SELECT coalesce(reject_reason, 'stored') AS outcome, count(*) AS messages
FROM verdicts
GROUP BY ALL
