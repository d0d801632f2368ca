WITH counted AS (
    SELECT * FROM timed WHERE ingestion_timestamp <= ts + INTERVAL 24 HOURS
)
SELECT c.user_id, c.product_id, c.ts AS cart_time, min(p.ts) AS purchase_time,
    min(p.ts) IS NULL AS abandoned
FROM counted c
LEFT JOIN counted p
    ON p.is_purchase AND p.user_id = c.user_id AND p.product_id = c.product_id
        AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 60 MINUTES
WHERE c.is_cart
GROUP BY c.user_id, c.product_id, c.ts
