SELECT ts AS "date", (dayofweek(ts) + 1)::INT AS day_of_week,
    CASE WHEN dayofweek(ts) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
    count(DISTINCT user_id) AS unique_users, count(*) AS total_events,
    (200 * total_events + unique_users) // (2 * unique_users) / 100 AS avg_events_per_user
FROM timed
GROUP BY ts
ORDER BY ts DESC
LIMIT 14
