SELECT * FROM silver WHERE ingestion_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
