WITH RECURSIVE known AS (
    SELECT DISTINCT user_id, session_id
    FROM typed
    WHERE user_id <> 'visitor' AND trim(user_id, ' ') <> ''
),
links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM known a JOIN known b USING (session_id)
    WHERE session_id <> 'undefined' AND trim(session_id, ' ') <> ''
),
reachable AS (
    SELECT user_id, user_id AS member FROM known
    UNION
    SELECT user_id, other FROM reachable JOIN links ON one = member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY user_id
