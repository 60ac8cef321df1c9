-- uses: hourly_articles
SELECT epiweek FROM hourly_articles INTERSECT SELECT epiweek FROM weekly_views
