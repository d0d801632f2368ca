SELECT user_id, step_no, ts AS "timestamp", event_type, product_id,
    (epoch_us(ts) - epoch_us(lag(ts) OVER steps)) / 1e6 AS seconds_since_previous,
    count(*) FILTER (is_purchase) OVER steps - is_purchase::INT AS purchases_before
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY ts, event_type, product_id NULLS FIRST)
            AS step_no
    FROM timed
    WHERE user_id IN (SELECT user_id FROM timed WHERE is_purchase)
)
WINDOW steps AS (PARTITION BY user_id ORDER BY step_no)
