SELECT user_id,
    count(*) FILTER (origin = 'bronze') AS web_events,
    count(*) FILTER (origin = 'app') AS app_events,
    min(ts) AS first_seen_date,
    max(ts) AS last_seen_date
FROM all_sources
WHERE is_valid AND origin <> 'csv'
GROUP BY user_id
