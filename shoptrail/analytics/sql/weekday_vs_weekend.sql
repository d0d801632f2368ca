SELECT CASE WHEN dayofweek(ts) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
    count(DISTINCT user_id) AS total_users,
    count(*) AS total_events,
    (200 * total_events + total_users) // (2 * total_users) / 100 AS avg_events_per_user,
    count(*) FILTER (is_view) AS product_views,
    count(*) FILTER (is_cart) AS add_to_carts,
    count(*) FILTER (is_purchase) AS purchases,
    sum(CASE WHEN is_purchase THEN amount ELSE 0 END)::DECIMAL(28, 2) AS revenue,
    sign(revenue) * (((200 * abs(revenue))::HUGEINT + total_users) // (2 * total_users)) / 100
        AS revenue_per_user
FROM timed
GROUP BY 1
