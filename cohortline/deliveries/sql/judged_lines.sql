-- Each line with its fields by column name, and the first reason to reject it, if any.
-- uses: split_lines, line_fields
SELECT line_id, delivery_date, file_name, raw_line, field,
       CASE WHEN field IS NULL THEN 'unknown_file'
            WHEN header_line IS NULL OR NOT each_named_once THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_fields'
            WHEN NOT all_fit THEN 'bad_value'
       END AS reason
FROM split_lines
LEFT JOIN (
    SELECT line_id, map_from_entries(list((column_name, text))) AS field,
           bool_and(times_named = 1) AS each_named_once, bool_and(fits) AS all_fit
    FROM line_fields
    GROUP BY line_id
) USING (line_id)
