SELECT session_id, user_id, count(*) AS event_count, count(behind) AS out_of_order_events,
    max(behind) / 1e6 AS max_behind_seconds
FROM (
    SELECT session_id, user_id, (
        SELECT epoch_us(max(o.ts)) - epoch_us(e.ts)
        FROM timed o
        WHERE o.session_id = e.session_id AND o.user_id = e.user_id
            AND o.ts > e.ts AND o.ingestion_timestamp < e.ingestion_timestamp
    ) AS behind
    FROM timed e
    WHERE session_id IS NOT NULL
)
GROUP BY session_id, user_id
HAVING count(behind) > 0
