SELECT *
FROM (
    SELECT nullif(trim(user_id, ' '), '') AS user_id,
        nullif(trim(session_id, ' '), '') AS session_id,
        nullif(trim(event_time, ' '), '') AS event_time,
        nullif(trim(event_type, ' '), '') AS event_type,
        nullif(trim(product_id, ' '), '') AS product_id,
        nullif(trim(amount, ' '), '') AS amount,
        nullif(trim(outcome, ' '), '') AS outcome,
        ingestion_timestamp, source_file, ingestion_date
    FROM bronze
)
WHERE user_id IS NOT NULL AND event_type IS NOT NULL
    AND (product_id IS NOT NULL OR event_type NOT IN ('product_view', 'add_to_cart', 'purchase'))
    AND (amount IS NOT NULL OR event_type <> 'purchase')
