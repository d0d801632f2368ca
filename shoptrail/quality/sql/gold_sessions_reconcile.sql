SELECT coalesce(s.session_id, f.session_id) AS session_id,
    coalesce(s.user_id, f.user_id) AS user_id,
    CASE WHEN s.user_id IS NULL THEN 'not_stored'
        WHEN f.user_id IS NULL THEN 'no_facts' ELSE 'differs'
    END AS problem,
    session_event_count AS stored_count, n AS fact_count,
    make_timestamp(epoch_us(session_start_time)) AS stored_start,
    make_timestamp(epoch_us(earliest)) AS fact_start,
    make_timestamp(epoch_us(session_end_time)) AS stored_end,
    make_timestamp(epoch_us(latest)) AS fact_end
FROM prior_sessions s
FULL JOIN (
    SELECT session_id, user_id, count(*) AS n, min(event_time) AS earliest,
        max(event_time) AS latest
    FROM prior_facts
    WHERE user_id IS NOT NULL
    GROUP BY session_id, user_id
) f ON s.user_id = f.user_id AND s.session_id IS NOT DISTINCT FROM f.session_id
WHERE session_event_count IS DISTINCT FROM n
    OR session_start_time IS DISTINCT FROM earliest
    OR session_end_time IS DISTINCT FROM latest
