SELECT 'users' AS table_name, count(*) AS row_count
FROM (SELECT user_id FROM prior_users UNION SELECT user_id FROM typed)
UNION ALL
SELECT 'sessions', count(*)
FROM (SELECT session_id, user_id FROM prior_sessions UNION SELECT session_id, user_id FROM typed)
UNION ALL
SELECT 'products', count(product_id)
FROM (SELECT product_id FROM prior_products UNION SELECT product_id FROM typed)
UNION ALL
SELECT 'event_types', count(event_type)
FROM (SELECT event_type FROM prior_facts UNION SELECT event_type FROM typed)
UNION ALL
SELECT 'time', count(*)
FROM (SELECT epoch_us(event_time) FROM prior_facts UNION SELECT epoch_us(ts) FROM typed)
UNION ALL
SELECT 'events', (SELECT count(*) FROM prior_facts) + (SELECT count(*) FROM typed)
