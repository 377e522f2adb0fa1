-- The state of every required file on every delivery day.
-- uses: split_lines, required_columns
WITH files AS (
    SELECT delivery_date, file_name,
           (SELECT count(*) FROM csv_landing AS line
            WHERE line.delivery_date = days.delivery_date AND line.file_name = required.file_name)
               AS line_count,
           (SELECT string_agg(DISTINCT column_name, ',' ORDER BY column_name)
            FROM split_lines AS line JOIN required_columns USING (file_name)
            WHERE line.delivery_date = days.delivery_date AND line.file_name = required.file_name
              AND list_contains(names, column_name) IS NOT TRUE) AS missing_columns
    FROM (SELECT DISTINCT delivery_date FROM csv_landing) AS days,
         (SELECT DISTINCT file_name FROM required_columns) AS required
)
SELECT *,
       CASE WHEN line_count = 0 THEN 'missing'
            WHEN missing_columns NOTNULL THEN 'bad_header'
            ELSE 'ok' END AS status,
       bool_and(status = 'ok') OVER (PARTITION BY delivery_date) AS delivery_ok
FROM files
