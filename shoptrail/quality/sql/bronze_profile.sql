SELECT field_name,
    count(source_file) AS row_count,
    count(source_file) - count(v) AS null_count,
    count(*) FILTER (trim(v, ' ') = '') AS blank_count,
    count(DISTINCT v) AS distinct_count,
    100 * count(v) / nullif(count(source_file), 0) AS completeness_pct
FROM raw_fields LEFT JOIN cells USING (field_name)
GROUP BY field_name
