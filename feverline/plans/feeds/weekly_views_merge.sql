-- uses: weekly_counts, fetched_views
SELECT article, epiweek, coalesce(f.view_count, s.view_count) AS view_count,
       CASE WHEN s.article IS NULL THEN 'inserted'
            WHEN f.view_count IS NULL OR f.view_count = s.view_count THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM weekly_counts AS s FULL JOIN fetched_views AS f USING (article, epiweek)
