SELECT rule_id, rule_name,
    CASE WHEN is_known THEN count(source_file) END AS checked_rows,
    CASE WHEN is_known THEN count(source_file) FILTER (
        CASE check_kind
            WHEN 'not_null' THEN v IS NULL
            WHEN 'one_of' THEN v IS NOT NULL AND list_contains(allowed_values, v) IS NOT TRUE
            WHEN 'max_length' THEN length(v) > max_chars
        END
    ) END AS failed_rows
FROM (
    SELECT *,
        check_kind IN ('not_null', 'one_of', 'max_length')
            AND field_name IN (SELECT field_name FROM raw_fields) AS is_known
    FROM validation_rules
) r
LEFT JOIN cells c ON c.field_name = r.field_name
    AND (event_types IS NULL OR list_contains(event_types, row_type))
GROUP BY rule_id, rule_name, is_known
