SELECT *, count(*) OVER same_event AS copies
FROM silver
WINDOW same_event AS (
    PARTITION BY user_id, session_id, event_time, event_type, product_id, amount, outcome
)
QUALIFY row_number() OVER (same_event ORDER BY ingestion_timestamp, source_file, ingestion_date) = 1
