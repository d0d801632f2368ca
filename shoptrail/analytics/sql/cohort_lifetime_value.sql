WITH cohorts AS (
    SELECT user_id, date_trunc('week', min(ts))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY date_trunc('week', min(ts))) AS cohort_users
    FROM timed
    GROUP BY user_id
),
weeks AS (
    SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS week_no, cohort_users,
        count(DISTINCT user_id) AS active_users,
        100 * count(DISTINCT user_id) / cohort_users AS retention_pct,
        coalesce(sum(amount) FILTER (is_purchase), 0)::DECIMAL(28, 2) AS revenue
    FROM timed JOIN cohorts USING (user_id)
    GROUP BY 1, 2, 3
)
SELECT *,
    (sum(revenue) OVER (PARTITION BY cohort_week ORDER BY week_no))::DOUBLE / cohort_users
        AS value_per_user
FROM weeks
