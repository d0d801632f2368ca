SELECT n AS total_purchasers, repeaters AS repeat_purchasers,
    (20000 * repeaters + n) // nullif(2 * n, 0) / 100 AS repeat_purchase_rate_pct,
    revenue::DECIMAL(28, 2) AS total_revenue,
    ((200 * revenue)::HUGEINT + n) // (2 * n) / 100 AS avg_revenue_per_user,
    round(mean_of_means::DECIMAL(38, 9), 2)::DOUBLE AS avg_order_value,
    (200 * orders + n) // (2 * n) / 100 AS avg_purchases_per_user
FROM (
    SELECT count(*) AS n, count(*) FILTER (own_orders > 1) AS repeaters, sum(spent) AS revenue,
        avg(spent::DOUBLE / own_orders) AS mean_of_means, sum(own_orders) AS orders
    FROM (
        SELECT count(*) AS own_orders, sum(amount) AS spent
        FROM typed
        WHERE is_order
        GROUP BY user_id
    )
)
