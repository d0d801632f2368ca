WITH stored AS (
    SELECT 'users' AS dimension, [user_id] AS k FROM prior_users
    UNION ALL SELECT 'sessions', [session_id, user_id] FROM prior_sessions
    UNION ALL SELECT 'products', [product_id] FROM prior_products
),
used AS (
    SELECT 'users' AS dimension, [user_id] AS k FROM prior_facts WHERE user_id IS NOT NULL
    UNION SELECT 'sessions', [session_id, user_id] FROM prior_facts WHERE user_id IS NOT NULL
    UNION SELECT 'products', [product_id] FROM prior_facts WHERE product_id IS NOT NULL
)
SELECT d AS dimension,
    (SELECT count(*) FROM stored s WHERE s.dimension = d) AS row_count,
    (SELECT count(DISTINCT k) FROM stored s WHERE s.dimension = d) AS distinct_keys,
    (SELECT count(*) FROM used u WHERE u.dimension = d) AS fact_keys,
    (SELECT count(*) FROM (FROM stored EXCEPT FROM used) x WHERE x.dimension = d) AS unused_keys,
    (SELECT count(*) FROM (FROM used EXCEPT FROM stored) x WHERE x.dimension = d) AS missing_keys
FROM (VALUES ('users'), ('sessions'), ('products')) dimensions (d)
