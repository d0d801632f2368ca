SELECT *
FROM bronze
QUALIFY ingestion_timestamp
    = max(ingestion_timestamp) OVER (PARTITION BY source_file, ingestion_date)
