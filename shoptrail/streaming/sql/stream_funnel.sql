SELECT d.ingestion_date,
    count(DISTINCT user_id) FILTER (is_view) AS users_who_viewed,
    count(DISTINCT user_id) FILTER (is_cart) AS users_who_carted,
    count(DISTINCT user_id) FILTER (is_purchase) AS users_who_purchased,
    (20000 * users_who_purchased + users_who_viewed) // nullif(2 * users_who_viewed, 0) / 100
        AS overall_conversion_pct
FROM (SELECT DISTINCT ingestion_date FROM typed) d
JOIN (SELECT DISTINCT ingestion_date, user_id, is_view, is_cart, is_purchase FROM typed) e
    ON e.ingestion_date <= d.ingestion_date
GROUP BY d.ingestion_date
