WITH activity AS (
    SELECT count(*) AS n, count(*) FILTER (is_purchase) AS purchases,
        sum(CASE WHEN is_purchase THEN amount ELSE 0 END) AS spent
    FROM typed
    GROUP BY user_id
),
segments AS (
    SELECT
        CASE WHEN n <= 5 THEN 'Low Activity (1-5 events)'
            WHEN n <= 20 THEN 'Medium Activity (6-20 events)'
            ELSE 'High Activity (20+ events)'
        END AS user_segment,
        count(*) AS users, sum(count(*)) OVER () AS whole, sum(n) AS events,
        sum(purchases) AS purchases, (sum(spent) * 100)::HUGEINT AS cents, count(spent) AS spenders
    FROM activity
    GROUP BY 1
)
SELECT user_segment, users AS user_count,
    (20000 * users + whole) // (2 * whole) / 100 AS pct_of_users,
    (200 * events + users) // (2 * users) / 100 AS avg_events_per_user,
    (200 * purchases + users) // (2 * users) / 100 AS avg_purchases,
    sign(cents) * ((2 * abs(cents) + spenders) // (2 * spenders)) / 100 AS avg_spent
FROM segments
