SELECT user_id, event_id, event_type, product_id, amount, "timestamp"
FROM facts
WHERE user_id IN (SELECT user_id FROM typed WHERE is_purchase)
ORDER BY user_id, event_id
LIMIT 20
