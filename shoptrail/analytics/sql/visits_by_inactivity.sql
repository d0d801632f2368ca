WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTES AS resumes
    FROM timed
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (resumes) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no
    FROM marked
)
SELECT user_id, visit_no, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS event_count,
    count(*) FILTER (is_purchase) AS purchases
FROM numbered
GROUP BY user_id, visit_no
