-- uses: weekly_counts, watched
WITH cells AS (
    SELECT * FROM weekly_counts JOIN watched USING (article)
    WHERE epiweek BETWEEN 200750 AND 201652
), articles AS (
    SELECT article, trunc(median(view_count)) AS fill FROM cells
    GROUP BY article HAVING count(view_count) > 0
), filled AS (
    SELECT article, epiweek, coalesce(view_count, fill)::DOUBLE AS view_count,
           if(cells.view_count IS NULL, 'median', 'observed') AS origin
    FROM (SELECT *, unnest((SELECT list(DISTINCT epiweek) FROM cells)) AS epiweek FROM articles)
    LEFT JOIN cells USING (article, epiweek)
)
SELECT * FROM filled WHERE epiweek NOT IN (200853, 201453)
UNION ALL
SELECT article, leap, median(view_count) FILTER (epiweek < leap), 'week53'
FROM (SELECT *, unnest([200853, 201453]) AS leap FROM filled)
GROUP BY article, leap
