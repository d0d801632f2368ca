SELECT * REPLACE (event_id + (SELECT coalesce(max(event_id), 0) FROM prior_facts) AS event_id)
FROM facts
