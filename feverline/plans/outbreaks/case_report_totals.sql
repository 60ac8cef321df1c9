-- uses: case_report_rows
SELECT report_date, coalesce(sum(case_count), 0)::BIGINT AS reported_cases, count(*) AS n_rows,
       count(*) - count(case_count) AS n_missing
FROM case_report_rows
GROUP BY report_date
