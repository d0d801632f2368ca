SELECT source_file, declared_rows, coalesce(n, 0) AS loaded_rows, coalesce(loads, 0) AS load_count,
    CASE WHEN n IS NULL THEN 'not_loaded'
        WHEN declared_rows IS NULL THEN 'unverified'
        WHEN n < declared_rows THEN 'short'
        WHEN n > declared_rows THEN 'excess'
        ELSE 'ok'
    END AS status
FROM (
    SELECT source_file, count(*) AS n, count(DISTINCT ingestion_timestamp) AS loads
    FROM bronze
    GROUP BY source_file
)
FULL JOIN (
    SELECT source_file,
        CASE WHEN bool_and(row_count IS NOT NULL) THEN sum(row_count)::BIGINT END AS declared_rows
    FROM (SELECT DISTINCT * FROM upload_receipts)
    GROUP BY source_file
) USING (source_file)
