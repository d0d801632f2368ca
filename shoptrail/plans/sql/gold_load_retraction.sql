WITH marked AS (
    SELECT *, ingestion_timestamp = last_load AND ingestion_date <> DATE '2025-01-30' AS stays
    FROM typed JOIN (
        SELECT source_file, ingestion_date, max(ingestion_timestamp) AS last_load
        FROM bronze
        GROUP BY ALL
    ) USING (source_file, ingestion_date)
),
table_rows AS (
    SELECT unnest(['silver', 'events']) AS table_name, stays, false AS recounted, false AS retimed
    FROM marked
    UNION ALL
    SELECT 'users', bool_or(stays), count(session_id) FILTER (NOT stays) > 0,
        [min(ts), max(ts)] IS DISTINCT FROM [min(ts) FILTER (stays), max(ts) FILTER (stays)]
    FROM marked GROUP BY user_id
    UNION ALL
    SELECT 'sessions', bool_or(stays), NOT bool_and(stays),
        [min(ts), max(ts)] IS DISTINCT FROM [min(ts) FILTER (stays), max(ts) FILTER (stays)]
    FROM marked GROUP BY session_id, user_id
    UNION ALL
    SELECT 'products', bool_or(stays), false, false
    FROM marked WHERE product_id IS NOT NULL GROUP BY product_id
    UNION ALL SELECT 'event_types', bool_or(stays), false, false FROM marked GROUP BY event_type
    UNION ALL SELECT 'time', bool_or(stays), false, false FROM marked GROUP BY ts
)
SELECT table_name, count(stays) AS rows_before, count(*) FILTER (NOT stays) AS deleted_rows,
    count(*) FILTER (stays AND (recounted OR retimed)) AS updated_rows,
    count(*) FILTER (stays AND retimed) AS retimed_rows, count(*) FILTER (stays) AS row_count
FROM (
    SELECT unnest(['silver', 'events', 'users', 'sessions', 'products', 'event_types', 'time'])
        AS table_name
)
LEFT JOIN table_rows USING (table_name)
GROUP BY table_name
