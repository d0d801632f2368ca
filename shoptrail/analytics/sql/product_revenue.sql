SELECT product_id,
    count(*) FILTER (is_view) AS view_count,
    count(*) FILTER (is_cart) AS add_to_cart_count,
    count(*) FILTER (is_purchase) AS purchase_count,
    coalesce(sum(amount) FILTER (is_order), 0)::DECIMAL(28, 2) AS revenue,
    rank() OVER (ORDER BY coalesce(sum(amount) FILTER (is_order), 0) DESC) AS revenue_rank,
    count(DISTINCT user_id) FILTER (is_view) AS viewers,
    100 * count(DISTINCT user_id) FILTER (is_view AND bought) / nullif(viewers, 0) AS conversion_pct
FROM (SELECT *, bool_or(is_purchase) OVER (PARTITION BY product_id, user_id) AS bought FROM typed)
WHERE product_id IS NOT NULL
GROUP BY product_id
