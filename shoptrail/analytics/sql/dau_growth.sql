WITH days AS (
    SELECT event_date, count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER (event_date = first_date) AS new_users
    FROM (SELECT *, min(event_date) OVER (PARTITION BY user_id) AS first_date FROM timed)
    GROUP BY event_date
)
SELECT d.event_date, d.users AS unique_users, d.new_users, d.users - d.new_users AS returning_users,
    coalesce(p.users, 0) AS previous_day_users, 100 * (d.users - p.users) / p.users AS growth_pct
FROM days d LEFT JOIN days p ON p.event_date = d.event_date - 1
