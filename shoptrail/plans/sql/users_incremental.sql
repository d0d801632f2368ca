SELECT user_id,
    least(make_timestamp(epoch_us(first_seen_date)), earliest) AS first_seen_date,
    greatest(make_timestamp(epoch_us(last_seen_date)), latest) AS last_seen_date,
    coalesce(total_events, 0) + coalesce(n, 0) AS total_events,
    CASE WHEN prior_users.total_events IS NULL THEN 'inserted'
        WHEN n IS NULL THEN 'kept' ELSE 'updated'
    END AS merge_action
FROM prior_users
FULL JOIN (
    SELECT user_id, min(ts) AS earliest, max(ts) AS latest, count(session_id) AS n
    FROM typed
    GROUP BY user_id
) USING (user_id)
