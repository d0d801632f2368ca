WITH viewed AS (
    SELECT user_id, min(ts) AS reached FROM timed WHERE is_view GROUP BY user_id
),
carted AS (
    SELECT user_id, min(ts) AS reached, epoch_us(min(ts)) - epoch_us(min(v.reached)) AS waited
    FROM timed JOIN viewed v USING (user_id)
    WHERE is_cart AND ts >= v.reached
    GROUP BY user_id
),
purchased AS (
    SELECT user_id, epoch_us(min(ts)) - epoch_us(min(c.reached)) AS waited
    FROM timed JOIN carted c USING (user_id)
    WHERE is_purchase AND ts >= c.reached
    GROUP BY user_id
)
SELECT stage, event_type, users,
    100 * users / nullif(lag(users) OVER (ORDER BY stage), 0) AS pct_of_previous,
    waited / 1e6 AS median_seconds
FROM (
    SELECT 1 AS stage, 'product_view' AS event_type, count(*) AS users, NULL AS waited FROM viewed
    UNION ALL SELECT 2, 'add_to_cart', count(*), median(waited) FROM carted
    UNION ALL SELECT 3, 'purchase', count(*), median(waited) FROM purchased
)
