-- The log lines that count as requests for English articles.
-- uses: parsed_log_lines, calendar_days
SELECT parsed_log_lines.*, epiweek
FROM parsed_log_lines JOIN calendar_days ON day = log_date
WHERE project = 'en' AND fault IS NULL
