-- uses: hourly_articles
WITH sums AS (
    SELECT article, epiweek, coalesce(sum(view_count), 0)::BIGINT AS view_count
    FROM hourly_articles
    GROUP BY ALL
)
SELECT part.*, coalesce(whole.view_count, 0) AS project_views,
       part.view_count / nullif(whole.view_count, 0) AS project_share
FROM sums AS part LEFT JOIN sums AS whole ON whole.article = 'en' AND whole.epiweek = part.epiweek
WHERE part.article <> 'en'
