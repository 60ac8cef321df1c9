-- uses: case_report_rows
WITH counts AS (
    SELECT location, data_field, report_date, max(case_count) AS case_count
    FROM case_report_rows
    WHERE location IS NOT NULL AND data_field IS NOT NULL AND case_count IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT location, data_field, min(report_date) AS first_date FROM counts GROUP BY ALL
), changes AS (
    SELECT location, data_field, report_date, first_date, case_count,
           case_count - lag(case_count IGNORE NULLS) OVER (
               PARTITION BY location, data_field ORDER BY report_date) AS case_change
    FROM series
    JOIN (SELECT DISTINCT report_date FROM counts) ON report_date >= first_date
    LEFT JOIN counts USING (location, data_field, report_date)
)
SELECT * EXCLUDE (first_date),
       CASE WHEN case_count IS NULL THEN 'missing'
            WHEN report_date = first_date THEN 'first'
            ELSE ['down', 'same', 'up'][sign(case_change) + 2] END AS status
FROM changes
