SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INT
        AS view_rank,
    product_id, count(*) AS view_count
FROM (
    SELECT product_id,
        time_bucket(INTERVAL 6 HOURS, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM timed
    WHERE is_view
)
GROUP BY window_start, product_id
QUALIFY view_rank <= 10
