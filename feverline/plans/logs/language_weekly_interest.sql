-- uses: parsed_log_lines, calendar_days, watched
SELECT project AS language, epiweek, sum(views)::BIGINT AS total_views,
       coalesce(sum(views) FILTER (article IS NOT NULL), 0)::BIGINT AS watched_views,
       watched_views / nullif(total_views, 0) AS watched_share
FROM parsed_log_lines JOIN calendar_days ON day = log_date LEFT JOIN watched ON article = title
WHERE project SIMILAR TO '[a-z]+' AND fault IS NULL
GROUP BY project, epiweek
