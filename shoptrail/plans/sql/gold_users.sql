SELECT user_id, min(ts) AS first_seen_date, max(ts) AS last_seen_date,
    count(session_id) AS total_events
FROM typed
GROUP BY user_id
