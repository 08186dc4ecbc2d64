SELECT count(*) AS total_events FROM raw_events
