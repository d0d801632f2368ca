SELECT coalesce(p.session_id, e.session_id) AS session_id,
    coalesce(p.user_id, e.user_id) AS user_id,
    least(make_timestamp(epoch_us(p.session_start_time)), earliest) AS session_start_time,
    greatest(make_timestamp(epoch_us(p.session_end_time)), latest) AS session_end_time,
    coalesce(p.session_event_count, 0) + coalesce(n, 0) AS session_event_count,
    CASE WHEN p.user_id IS NULL THEN 'inserted' WHEN n IS NULL THEN 'kept' ELSE 'updated' END
        AS merge_action
FROM prior_sessions p
FULL JOIN (
    SELECT session_id, user_id, min(ts) AS earliest, max(ts) AS latest, count(*) AS n
    FROM typed
    GROUP BY session_id, user_id
) e ON p.session_id IS NOT DISTINCT FROM e.session_id AND p.user_id = e.user_id
