WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        SELECT DISTINCT session_id, user_id, product_id
        FROM typed
        WHERE is_purchase AND session_id IS NOT NULL
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT [session_id, user_id]) FROM items) / (a.baskets * b.baskets)
        AS lift
FROM items a JOIN items b USING (session_id, user_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
