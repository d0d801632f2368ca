WITH ids AS (
    SELECT event_id, count(*) AS copies, count(DISTINCT f) AS variants,
        event_id - lag(event_id) OVER (ORDER BY event_id) - 1 AS skipped
    FROM prior_facts f
    GROUP BY event_id
)
SELECT *, repeated_ids = 0 AND missing_ids = 0 AND invalid_rows = 0 AS passed
FROM (
    SELECT count(*) AS row_count,
        count(DISTINCT event_id) AS distinct_ids,
        (SELECT count(*) FROM ids WHERE copies > 1) AS repeated_ids,
        (SELECT count(*) FROM ids WHERE variants > 1) AS conflicting_ids,
        (SELECT coalesce(sum(skipped), 0)::BIGINT FROM ids) AS missing_ids,
        (SELECT count(*) FROM ids WHERE skipped > 0) AS gap_count,
        count(*) FILTER (
            user_id IS NULL OR event_type IS NULL
            OR event_type IN ('product_view', 'add_to_cart', 'purchase') AND product_id IS NULL
            OR event_type = 'purchase' AND amount IS NULL
        ) AS invalid_rows,
        count(*) FILTER (event_time IS NULL) AS untimed_rows
    FROM prior_facts
)
