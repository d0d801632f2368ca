SELECT from_type, to_type, count(*) AS moves,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS pct_of_from
FROM (
    SELECT unnest(list_prepend(NULL, kinds)) AS from_type, unnest(kinds) AS to_type
    FROM (
        SELECT list(event_type ORDER BY step) AS kinds
        FROM session_steps
        GROUP BY session_id, user_id
    )
)
GROUP BY from_type, to_type
