SELECT start_date, count(*) AS sessions, count(*) FILTER (n = 1) AS single_event_sessions,
    count(*) FILTER (purchased) AS purchasing_sessions, avg(n) AS avg_events,
    median(duration) / 1e6 AS median_duration_seconds
FROM (
    SELECT min(event_date) AS start_date, count(*) AS n, bool_or(is_purchase) AS purchased,
        epoch_us(max(ts)) - epoch_us(min(ts)) AS duration
    FROM session_steps
    GROUP BY session_id, user_id
)
GROUP BY start_date
