SELECT event_at::DATE AS event_date, count(*) AS events,
       count(*) FILTER (ingested_at >= TIMESTAMP '2025-05-05') AS added,
       max(ingested_at) AS last_ingested_at
FROM staged
GROUP BY ALL
