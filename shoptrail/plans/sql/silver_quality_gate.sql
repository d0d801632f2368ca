WITH held AS (
    SELECT source_file, ingestion_timestamp,
        string_agg(threshold_id, ',' ORDER BY threshold_id) AS breached_thresholds
    FROM (
        SELECT source_file, ingestion_timestamp, threshold_id
        FROM cells JOIN quality_thresholds t USING (field_name)
        WHERE severity = 'critical' AND (t.event_type IS NULL OR t.event_type = row_type)
        GROUP BY source_file, ingestion_timestamp, threshold_id, max_null_pct
        HAVING 100 * count(*) FILTER (v IS NULL) > max_null_pct * count(*)
    )
    GROUP BY ALL
),
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, event_type AS row_type FROM bronze
),
failed AS (
    SELECT row_no, string_agg(rule_id, ',' ORDER BY rule_id) AS failed_rules
    FROM numbered UNPIVOT INCLUDE NULLS (v FOR field_name IN (
        user_id, session_id, event_time, event_type, product_id, amount, outcome
    ))
    JOIN validation_rules USING (field_name)
    WHERE (event_types IS NULL OR list_contains(event_types, row_type))
        AND CASE check_kind
            WHEN 'not_null' THEN v IS NULL
            WHEN 'one_of' THEN v IS NOT NULL AND list_contains(allowed_values, v) IS NOT TRUE
            WHEN 'max_length' THEN length(v) > max_chars
        END
    GROUP BY row_no
)
SELECT numbered.* EXCLUDE (row_no, row_type),
    CASE
        WHEN breached_thresholds IS NOT NULL THEN 'held'
        WHEN failed_rules IS NOT NULL THEN 'rejected'
        ELSE 'published'
    END AS status,
    failed_rules, breached_thresholds
FROM numbered
LEFT JOIN failed USING (row_no)
LEFT JOIN held USING (source_file, ingestion_timestamp)
