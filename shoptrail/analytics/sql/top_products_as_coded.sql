SELECT product_id, view_count,
    (20000 * view_count + all_views) // (2 * all_views) / 100 AS pct_of_all_views,
    0::BIGINT AS add_to_cart_count, 0::BIGINT AS purchase_count
FROM (
    SELECT product_id, count(*) AS view_count, sum(count(*)) OVER () AS all_views
    FROM typed
    WHERE is_view
    GROUP BY product_id
)
ORDER BY view_count DESC, product_id
LIMIT 10
