SELECT dimension, user_id, session_id, product_id, count(*) AS fact_rows
FROM (
    SELECT 'users' AS dimension, user_id
    FROM prior_facts ANTI JOIN prior_users USING (user_id)
    WHERE user_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'sessions' AS dimension, f.user_id, f.session_id
    FROM prior_facts f ANTI JOIN prior_sessions s
        ON f.user_id = s.user_id AND f.session_id IS NOT DISTINCT FROM s.session_id
    WHERE f.user_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'products' AS dimension, product_id
    FROM prior_facts ANTI JOIN prior_products USING (product_id)
    WHERE product_id IS NOT NULL
)
GROUP BY ALL
