WITH started AS (
    SELECT session_id, user_id, product_id, min(ts) AS cart_time
    FROM timed
    WHERE is_cart AND session_id IS NOT NULL
    GROUP BY ALL
),
outcomes AS (
    SELECT c.product_id, count(*) FILTER (p.session_id = c.session_id) = 0 AS abandoned,
        count(*) FILTER (p.session_id <> c.session_id) > 0 AS bought_elsewhere
    FROM started c
    LEFT JOIN timed p
        ON p.is_purchase AND p.user_id = c.user_id AND p.product_id = c.product_id
            AND p.ts >= c.cart_time
    GROUP BY c.session_id, c.user_id, c.product_id
)
SELECT product_id, count(*) AS carts, count(*) FILTER (abandoned) AS abandoned_carts,
    count(*) FILTER (abandoned AND bought_elsewhere) AS recovered_carts,
    100 * abandoned_carts / carts AS abandonment_pct
FROM outcomes
GROUP BY product_id
