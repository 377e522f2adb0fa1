-- One row per line and required column: its text, and whether that fits the column's type.
-- uses: split_lines, required_columns
SELECT line_id, column_name,
       len([name FOR name IN names IF name = column_name]) AS times_named,
       nullif(fields[list_position(names, column_name)], '') AS text,
       text IS NULL OR coalesce(CASE data_type
           WHEN 'VARCHAR' THEN true
           WHEN 'DATE' THEN
               text SIMILAR TO '\d{4}-\d\d-\d\d' AND year(try_cast(text AS DATE)) > 0
           WHEN 'TIMESTAMP' THEN
               text SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
               AND year(try_cast(text AS TIMESTAMP)) > 0
           WHEN 'INTEGER' THEN text SIMILAR TO '-?\d+' AND try_cast(text AS INTEGER) NOTNULL
           WHEN 'DECIMAL(12,2)' THEN
               text SIMILAR TO '-?\d+(\.\d+)?' AND try_cast(text AS DECIMAL(12, 2)) NOTNULL
           WHEN 'DECIMAL(14,2)' THEN
               text SIMILAR TO '-?\d+(\.\d+)?' AND try_cast(text AS DECIMAL(14, 2)) NOTNULL
       END, false) AS fits
FROM split_lines JOIN required_columns USING (file_name)
