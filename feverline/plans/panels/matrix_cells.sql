-- Every cell of the well-formed lines of the wide exports, under its header's name.
WITH split AS (
    SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           list_transform(
               regexp_extract_all(',' || regexp_replace(raw_line, '\r$', ''),
                                  ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM matrix_lines
), cells AS (
    SELECT file_name, try_cast(body.fields[1] AS TIMESTAMP) AS hour_ts,
           generate_subscripts(head.fields[2:], 1) AS column_no,
           unnest(head.fields[2:]) AS series_name, unnest(body.fields[2:]) AS cell
    FROM split AS body JOIN split AS head USING (file_name)
    WHERE head.is_header AND NOT body.is_header AND len(body.fields) = len(head.fields)
      AND body.fields[1] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
)
SELECT file_name, column_no, series_name, hour_ts,
       CASE WHEN cell SIMILAR TO '-?\d+(\.\d+)?' THEN try_cast(cell AS DECIMAL(38, 18)) END AS views
FROM cells
WHERE hour_ts IS NOT NULL
