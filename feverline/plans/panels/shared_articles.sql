-- uses: hourly_articles
SELECT article FROM hourly_articles INTERSECT SELECT article FROM weekly_views
