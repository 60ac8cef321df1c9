-- uses: hourly_articles
WITH grid AS (
    SELECT article, unnest((SELECT list(epiweek) FROM calendar_weeks
                            WHERE epiweek BETWEEN 200750 AND 201409)) AS epiweek
    FROM (SELECT DISTINCT article FROM hourly_articles)
)
SELECT article, epiweek, coalesce(sum(view_count), 0)::BIGINT AS view_count
FROM grid LEFT JOIN hourly_articles USING (article, epiweek)
GROUP BY ALL
