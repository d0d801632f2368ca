SELECT ingestion_date,
    CASE WHEN (SELECT max(ingestion_date) FROM bronze) - ingestion_date > 90
        THEN 'archive' ELSE 'live'
    END AS location,
    count(*) AS row_count,
    count(DISTINCT source_file) AS source_files
FROM bronze
GROUP BY ingestion_date
