SELECT array_to_string(kinds[greatest(bought - 4, 1):bought], '>') AS path,
    count(*) AS sessions,
    100 * count(*) / sum(count(*)) OVER () AS pct_of_sessions,
    avg(took) / 1e6 AS avg_seconds_to_purchase
FROM (
    SELECT list(event_type ORDER BY step) AS kinds, min(step) FILTER (is_purchase) AS bought,
        epoch_us(min(ts) FILTER (is_purchase)) - epoch_us(min(ts)) AS took
    FROM session_steps
    GROUP BY session_id, user_id
)
WHERE bought IS NOT NULL
GROUP BY 1
