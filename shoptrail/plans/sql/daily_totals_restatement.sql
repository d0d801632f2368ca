SELECT event_date,
    count(*) FILTER (is_old) AS events_before,
    count(*) AS events_after,
    count(DISTINCT user_id) FILTER (is_old) AS users_before,
    count(DISTINCT user_id) AS users_after,
    coalesce(sum(amount) FILTER (is_purchase AND is_old), 0)::DECIMAL(28, 2) AS revenue_before,
    coalesce(sum(amount) FILTER (is_purchase), 0)::DECIMAL(28, 2) AS revenue_after
FROM (SELECT *, (SELECT max(ingestion_date) FROM bronze) - ingestion_date > 6 AS is_old FROM timed)
GROUP BY event_date
HAVING NOT bool_and(is_old)
