-- uses: hourly_articles, dated_target
WITH grid AS (
    SELECT series_name,
           unnest((SELECT generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)
                   FROM hourly_articles))::DATE AS week_end
    FROM (SELECT DISTINCT series_name FROM hourly_articles)
), sums AS (
    SELECT series_name, week_end, coalesce(sum(view_count), 0)::BIGINT AS view_count
    FROM grid LEFT JOIN hourly_articles USING (series_name, week_end)
    WHERE week_end BETWEEN '2011-01-01' AND '2014-01-04'
    GROUP BY ALL
)
SELECT sums.*,
       (view_count - avg(view_count) OVER own)
           / nullif(max(view_count) OVER own - min(view_count) OVER own, 0) AS scaled_views,
       wili
FROM sums LEFT JOIN dated_target USING (week_end)
WINDOW own AS (PARTITION BY series_name)
