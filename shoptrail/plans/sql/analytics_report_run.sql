SELECT report, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'top_products' AS report, count(*) AS row_count, sum(n) AS total
    FROM (
        SELECT count(*) AS n FROM typed WHERE is_view GROUP BY product_id ORDER BY n DESC LIMIT 10
    )
    UNION ALL
    SELECT 'conversion_funnel', 1, count(DISTINCT user_id) FROM typed WHERE is_purchase
    UNION ALL
    SELECT 'daily_active_users', count(*), sum(n)
    FROM (SELECT count(*) AS n FROM timed GROUP BY event_date ORDER BY event_date DESC LIMIT 14)
    UNION ALL
    SELECT 'user_segments', count(DISTINCT [n > 5, n > 20]), count(*)
    FROM (SELECT count(*) AS n FROM typed GROUP BY user_id)
    UNION ALL
    SELECT 'purchase_metrics', 1, count(DISTINCT user_id) FROM typed WHERE is_order
    UNION ALL
    SELECT 'user_journey', least(count(*), 20), least(count(*), 20)
    FROM typed
    WHERE user_id IN (SELECT user_id FROM typed WHERE is_purchase)
    UNION ALL
    SELECT 'weekday_vs_weekend', count(DISTINCT dayofweek(ts) IN (0, 6)), count(*) FROM timed
)
