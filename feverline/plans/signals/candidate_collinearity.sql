-- uses: observed_pairs
WITH candidates AS (
    SELECT article FROM observed_pairs WHERE quiet
    GROUP BY article HAVING count(*) >= 52 AND isfinite(corr(view_count, ili))
    ORDER BY round(corr(view_count, ili), 9) DESC, article
    LIMIT 50
), counts AS (
    SELECT article, epiweek, view_count
    FROM weekly_counts JOIN candidates USING (article) JOIN calendar_weeks USING (epiweek)
    WHERE quiet
)
SELECT a.article AS article_a, other.article AS article_b,
       count(a.view_count + b.view_count) AS n_weeks,
       nullif(corr(a.view_count, b.view_count), 'NaN') AS r
FROM counts AS a
JOIN candidates AS other ON a.article < other.article
LEFT JOIN counts AS b ON b.article = other.article AND b.epiweek = a.epiweek
GROUP BY ALL
