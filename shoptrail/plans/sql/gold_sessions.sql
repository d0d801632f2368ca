SELECT session_id, user_id, min(ts) AS session_start_time, max(ts) AS session_end_time,
    count(*) AS session_event_count
FROM typed
GROUP BY session_id, user_id
