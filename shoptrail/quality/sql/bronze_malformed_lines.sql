SELECT source_file, line_no, line_text, len(fields)::INT AS field_count,
    CASE WHEN len(fields) < 7 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason
FROM csv_lines
WHERE len(fields) <> 7
