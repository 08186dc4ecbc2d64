WITH phases (phase, stored_until, built_until) AS (
    VALUES ('built', TIMESTAMP '2025-05-05', TIMESTAMP '2025-05-05'),
           ('appended', 'infinity', '2025-05-05'),
           ('compacted', 'infinity', '2025-05-05'),
           ('rebuilt', 'infinity', 'infinity')
)
SELECT phase,
       (SELECT count(*) FROM raw_fields WHERE ingested_at < stored_until) AS raw_rows,
       (SELECT count(*) FROM staged WHERE ingested_at < stored_until) AS staged_rows,
       if(n > 0, v, NULL) AS total_visitors,
       if(n > 0, a, NULL) AS total_adds,
       if(n > 0, o, NULL) AS total_purchases
FROM (
    SELECT phase, stored_until, count(event_type) AS n,
           count(DISTINCT [user_id]) FILTER (event_type = 'page_view') AS v,
           count(DISTINCT [user_id]) FILTER (event_type = 'add_to_cart') AS a,
           count(DISTINCT [user_id]) FILTER (event_type = 'order_placed') AS o
    FROM phases LEFT JOIN staged ON ingested_at < built_until
    GROUP BY ALL
)
