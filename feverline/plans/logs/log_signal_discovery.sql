-- uses: log_weekly_shares, national_ili, watched
WITH weeks AS (
    SELECT DISTINCT epiweek, ili
    FROM log_weekly_shares JOIN national_ili USING (epiweek)
    WHERE project_share IS NOT NULL AND ili IS NOT NULL
), grid AS (
    SELECT title, unnest((SELECT list(epiweek) FROM weeks)) AS epiweek
    FROM (SELECT DISTINCT title FROM log_weekly_shares)
), scored AS (
    SELECT title, nullif(corr(coalesce(project_share, 0), ili), 'NaN') AS r,
           count(project_share) AS weeks_seen
    FROM grid JOIN weeks USING (epiweek) LEFT JOIN log_weekly_shares USING (title, epiweek)
    GROUP BY title
)
SELECT title, (row_number() OVER (ORDER BY round(r, 9) DESC, title))::INT AS title_rank, r,
       weeks_seen, title IN (SELECT article FROM watched) AS on_watchlist
FROM scored
WHERE weeks_seen >= 8 AND r IS NOT NULL
QUALIFY title_rank <= 100
