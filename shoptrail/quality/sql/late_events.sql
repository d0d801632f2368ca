SELECT user_id, session_id, event_type, product_id, ts AS "timestamp", source_file,
    ingestion_timestamp, (epoch_us(ingestion_timestamp) - epoch_us(ts)) / 1e6 AS lag_seconds,
    CASE WHEN ts > ingestion_timestamp THEN 'future' ELSE 'late' END AS problem
FROM timed
WHERE ingestion_timestamp NOT BETWEEN ts AND ts + INTERVAL 24 HOURS
