SELECT *, (100 * revenue)::DOUBLE / day_revenue::DOUBLE AS pct_of_day
FROM (
    SELECT event_date, source_file, ingestion_timestamp, count(*) AS purchases,
        sum(amount)::DECIMAL(28, 2) AS revenue,
        (sum(sum(amount)) OVER (PARTITION BY event_date))::DECIMAL(28, 2) AS day_revenue
    FROM typed
    WHERE is_order
    GROUP BY event_date, source_file, ingestion_timestamp
)
