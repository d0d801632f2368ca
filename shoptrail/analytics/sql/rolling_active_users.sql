SELECT d.event_date,
    count(DISTINCT user_id) FILTER (u.event_date = d.event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (u.event_date > d.event_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d,
    100 * users_1d / users_30d AS stickiness_pct
FROM (SELECT DISTINCT event_date FROM timed) d
JOIN (SELECT DISTINCT event_date, user_id FROM timed) u
    ON u.event_date BETWEEN d.event_date - 29 AND d.event_date
GROUP BY d.event_date
