SELECT DISTINCT ts AS "timestamp", year(ts)::INT AS "year", month(ts)::INT AS "month",
    day(ts)::INT AS day_of_month, (dayofweek(ts) + 1)::INT AS day_of_week,
    CASE WHEN dayofweek(ts) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM typed
