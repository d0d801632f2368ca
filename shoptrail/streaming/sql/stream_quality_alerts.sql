SELECT source_file, ingestion_timestamp, threshold_id, severity, count(*) AS checked_rows,
    count(*) - count(v) AS null_rows
FROM cells JOIN quality_thresholds USING (field_name)
WHERE event_type IS NULL OR event_type = row_type
GROUP BY source_file, ingestion_timestamp, threshold_id, severity, max_null_pct
HAVING 100 * null_rows > max_null_pct * checked_rows
