WITH gaps AS (
    SELECT user_id,
        event_date - lag(event_date) OVER (PARTITION BY user_id ORDER BY event_date) AS gap
    FROM (SELECT DISTINCT user_id, event_date FROM timed WHERE is_order)
)
SELECT user_id, count(*) AS purchase_count, sum(amount)::DECIMAL(28, 2) AS total_spent,
    sum(amount)::DOUBLE / count(*) AS avg_order_value, count(*) > 1 AS is_repeat,
    min(ts) AS first_purchase_date, max(ts) AS last_purchase_date,
    (SELECT median(gap)::DOUBLE FROM gaps WHERE gaps.user_id = typed.user_id) AS median_gap_days
FROM typed
WHERE is_order
GROUP BY user_id
