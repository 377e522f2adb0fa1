-- Each line with its header's names and, if its quoting is sound, its unquoted fields.
SELECT *, string_split(header_line, ',') AS names,
       CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
           CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
           FOR field IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),')
       ] END AS fields
FROM csv_landing
