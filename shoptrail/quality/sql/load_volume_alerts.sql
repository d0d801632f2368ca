SELECT *,
    CASE WHEN baseline IS NULL THEN 'no_baseline'
        WHEN row_count < baseline / 2 THEN 'drop'
        WHEN row_count > baseline * 2 THEN 'spike'
        ELSE 'ok'
    END AS status
FROM (
    SELECT *,
        (ingestion_date - lag(ingestion_date) OVER (ORDER BY ingestion_date))::INT
            AS days_since_previous,
        CASE WHEN count(*) OVER earlier = 7 THEN (median(row_count) OVER earlier)::BIGINT END
            AS baseline
    FROM (SELECT ingestion_date, count(*) AS row_count FROM bronze GROUP BY ingestion_date)
    WINDOW earlier AS (ORDER BY ingestion_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
