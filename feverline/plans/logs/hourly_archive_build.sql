-- uses: parsed_log_lines, watched
WITH lines AS (
    SELECT *, log_date + to_hours(try_cast(regexp_extract(
               file_path, 'pagecounts-[0-9]{8}-([01][0-9]|2[0-3])[^/]*$', 1) AS INT)) AS hour_ts
    FROM parsed_log_lines
    WHERE hour_ts IS NOT NULL
)
SELECT 'en' AS series_name, hour_ts,
       try_cast(coalesce(sum(views) FILTER (project = 'en' AND fault IS DISTINCT FROM 'too_short'),
                         0) AS BIGINT) AS view_count
FROM lines
GROUP BY hour_ts
UNION ALL
SELECT 'en-' || title, hour_ts, sum(views)::BIGINT
FROM lines JOIN watched ON title = article
WHERE project = 'en' AND fault IS NULL
GROUP BY ALL
