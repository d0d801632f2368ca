SELECT ingestion_date,
    count(*) AS bronze_rows,
    count(*) FILTER (NOT is_named) AS missing_user_or_type,
    count(*) FILTER (is_named AND NOT is_valid AND product_id IS NULL) AS missing_product,
    count(*) FILTER (is_named AND NOT is_valid AND product_id IS NOT NULL) AS missing_amount,
    count(*) FILTER (is_valid) AS silver_rows,
    count(*) FILTER (is_valid AND session_id IS NULL) AS null_sessions,
    count(*) FILTER (is_valid AND ts IS NULL) AS bad_times,
    count(*) FILTER (is_valid AND amount IS NOT NULL AND parsed_amount IS NULL) AS bad_amounts
FROM (SELECT *, user_id IS NOT NULL AND event_type IS NOT NULL AS is_named FROM judged)
GROUP BY ingestion_date
