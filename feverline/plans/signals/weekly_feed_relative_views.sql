-- uses: weekly_counts, hourly_articles
WITH project AS (
    SELECT epiweek, sum(view_count) AS views FROM hourly_articles WHERE series_name = 'en'
    GROUP BY epiweek
)
SELECT article, epiweek, view_count, coalesce(views, 0)::BIGINT AS project_views,
       view_count / nullif(views, 0) AS project_share
FROM weekly_counts LEFT JOIN project USING (epiweek)
WHERE epiweek BETWEEN 200750 AND 201409
