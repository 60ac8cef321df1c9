-- uses: hourly_articles
WITH grid AS (
    SELECT series_name, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY)
                                FROM hourly_articles))::DATE AS day
    FROM (SELECT DISTINCT series_name FROM hourly_articles)
)
SELECT series_name, day AS view_date, coalesce(sum(view_count), 0)::BIGINT AS view_count,
       count(DISTINCT hour_ts) FILTER (view_count IS NOT NULL) AS n_hours
FROM grid LEFT JOIN hourly_articles USING (series_name, day)
GROUP BY ALL
