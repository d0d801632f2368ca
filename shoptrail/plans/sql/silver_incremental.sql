SELECT *,
    CASE WHEN ingestion_date IN (SELECT DISTINCT ingestion_date FROM bronze ORDER BY 1 DESC LIMIT 7)
        THEN 2 ELSE 1
    END AS run_no
FROM silver
