-- uses: article_daily_views, case_report_totals
WITH weeks AS (
    SELECT language, article, reported_cases, sum(view_count) AS views
    FROM article_daily_views
    JOIN case_report_totals ON view_date BETWEEN report_date - 6 AND report_date
    GROUP BY language, article, report_date, reported_cases
    HAVING count(view_count) = 7
)
SELECT language, article, count(views) AS n_reports, nullif(corr(views, reported_cases), 'NaN') AS r
FROM (SELECT DISTINCT language, article FROM article_daily_views)
LEFT JOIN weeks USING (language, article)
GROUP BY ALL
