SELECT day_of_week, v AS users_who_viewed, c AS users_who_carted, p AS users_who_purchased,
    (20000 * c + v) // nullif(2 * v, 0) / 100 AS view_to_cart_pct,
    (20000 * p + c) // nullif(2 * c, 0) / 100 AS cart_to_purchase_pct,
    (20000 * p + v) // nullif(2 * v, 0) / 100 AS overall_conversion_pct
FROM (
    SELECT (dayofweek(ts) + 1)::INT AS day_of_week,
        count(DISTINCT user_id) FILTER (is_view) AS v,
        count(DISTINCT user_id) FILTER (is_cart) AS c,
        count(DISTINCT user_id) FILTER (is_purchase) AS p
    FROM timed
    GROUP BY 1
)
