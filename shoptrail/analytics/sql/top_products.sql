-- (2 * n + d) // (2 * d) is n / d rounded half up, without a floating point step.
SELECT product_id, view_count,
    (20000 * view_count + all_views) // (2 * all_views) / 100 AS pct_of_all_views,
    add_to_cart_count, purchase_count
FROM (
    SELECT product_id, count(*) FILTER (is_view) AS view_count,
        count(*) FILTER (is_cart) AS add_to_cart_count,
        count(*) FILTER (is_purchase) AS purchase_count,
        (SELECT count(*) FROM typed WHERE is_view) AS all_views
    FROM typed
    GROUP BY product_id
)
WHERE view_count > 0
ORDER BY view_count DESC, product_id
LIMIT 10
