-- uses: parsed_log_lines
WITH days AS (
    SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
    FROM parsed_log_lines
)
SELECT log_date, count(DISTINCT file_path) AS n_files,
       count(DISTINCT file_path) FILTER (arrived_at >= log_date + INTERVAL 48 HOUR) AS n_late_files
FROM days LEFT JOIN parsed_log_lines USING (log_date)
GROUP BY log_date
