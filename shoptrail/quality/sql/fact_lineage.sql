SELECT
    row_number() OVER (
        ORDER BY ts NULLS FIRST, user_id, session_id NULLS FIRST, product_id NULLS FIRST,
            event_type, parsed_amount NULLS FIRST, outcome NULLS FIRST, ingestion_timestamp,
            source_file, ingestion_date, event_time NULLS FIRST, amount NULLS FIRST
    ) AS event_id,
    ingestion_timestamp, source_file, ingestion_date, event_time AS raw_time, amount AS raw_amount
FROM judged
WHERE is_valid
