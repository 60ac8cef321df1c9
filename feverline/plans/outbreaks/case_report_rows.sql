WITH split AS (
    SELECT file_name, line_no,
           list_transform(
               regexp_extract_all(',' || regexp_replace(raw_line, '\r$', ''),
                                  ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: nullif(nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), ''), 'NA')
           ) AS f
    FROM case_report_lines
)
SELECT file_name, line_no, try_cast(f[1] AS DATE) AS report_date, f[2] AS location,
       f[3] AS location_type, f[4] AS data_field, f[5] AS data_field_code, f[6] AS time_period,
       f[7] AS time_period_type,
       CASE WHEN f[8] SIMILAR TO '[0-9]+' THEN try_cast(f[8] AS BIGINT) END AS case_count,
       f[9] AS unit
FROM split
WHERE len(f) = 9 AND f[1] SIMILAR TO '\d{4}-\d\d-\d\d' AND report_date IS NOT NULL
