SELECT *
FROM (
    SELECT count(DISTINCT user_id) AS users, count(DISTINCT [session_id, user_id]) AS sessions,
        count(DISTINCT product_id) AS products, count(DISTINCT event_type) AS event_types,
        count(DISTINCT [ts]) AS "time", count(*) AS events
    FROM typed
)
UNPIVOT (row_count FOR table_name IN (users, sessions, products, event_types, "time", events))
