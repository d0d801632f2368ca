SELECT ['day_and_type', 'day', 'type', 'all'][grouping(event_date, event_type) + 1] AS grain,
    event_date, event_type, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
    count(*) FILTER (outcome = 'failure') AS failures,
    coalesce(sum(amount) FILTER (is_purchase), 0)::DECIMAL(28, 2) AS revenue
FROM timed
GROUP BY CUBE (event_date, event_type)
HAVING count(*) > 0
