SELECT threshold_id, ingestion_date, field_name, severity, count(*) AS checked_rows,
    count(*) - count(v) AS null_rows, 100 * (count(*) - count(v)) / count(*) AS null_pct
FROM cells JOIN quality_thresholds USING (field_name)
WHERE event_type IS NULL OR event_type = row_type
GROUP BY threshold_id, ingestion_date, field_name, severity, max_null_pct
HAVING 100 * null_rows > max_null_pct * checked_rows
