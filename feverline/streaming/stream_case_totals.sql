-- uses: case_report_rows
SELECT report_date, data_field, coalesce(sum(case_count), 0)::BIGINT AS reported_cases,
       count(*) AS n_rows
FROM case_report_rows
WHERE data_field IS NOT NULL
GROUP BY ALL
