SELECT event_date::TIMESTAMP AS window_start, (event_date + 1)::TIMESTAMP AS window_end, event_type,
    count(*) AS event_count,
    coalesce(sum(amount) FILTER (is_purchase), 0)::DECIMAL(28, 2) AS revenue
FROM timed
GROUP BY event_date, event_type
