SELECT source_file, ingestion_date, count(DISTINCT ingestion_timestamp) AS load_count,
    count(*) AS bronze_rows, count(*) FILTER (is_valid) AS silver_rows,
    min(ts) FILTER (is_valid) AS first_event_time, max(ts) FILTER (is_valid) AS last_event_time
FROM judged
GROUP BY source_file, ingestion_date
