WITH purchases AS (
    SELECT *, count(DISTINCT [session_id, user_id]) OVER (PARTITION BY product_id) AS bought_in
    FROM timed
    WHERE is_purchase AND session_id IS NOT NULL
)
SELECT p.product_id AS purchased_product_id, v.product_id AS viewed_product_id,
    count(DISTINCT [session_id, user_id]) AS sessions, bought_in AS purchase_sessions,
    100 * sessions / bought_in AS pct_of_purchases
FROM purchases p JOIN timed v USING (session_id, user_id)
WHERE v.is_view AND v.ts < p.ts
GROUP BY p.product_id, v.product_id, bought_in
