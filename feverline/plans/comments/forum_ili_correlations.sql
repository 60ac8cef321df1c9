-- uses: timed_comments, national_ili
WITH forums AS (
    SELECT forum, count(*) AS n_comments FROM timed_comments WHERE forum IS NOT NULL GROUP BY forum
), grid AS (
    SELECT *, unnest((SELECT list(epiweek) FROM calendar_weeks
                      WHERE epi_year BETWEEN 2008 AND 2016)) AS epiweek
    FROM forums
), weekly AS (
    SELECT forum, epiweek, count(*) AS in_week FROM timed_comments GROUP BY ALL
), yearly AS (
    SELECT forum, year(day) AS year, count(*) AS in_year FROM timed_comments GROUP BY ALL
), shares AS (
    SELECT forum, n_comments, coalesce(in_week, 0) / in_year AS share, ili
    FROM (SELECT *, epiweek // 100 AS year FROM grid)
    LEFT JOIN weekly USING (forum, epiweek)
    LEFT JOIN yearly USING (forum, year)
    LEFT JOIN national_ili USING (epiweek)
)
SELECT forum, n_comments, count(share + ili) AS n_weeks, nullif(corr(share, ili), 'NaN') AS r
FROM shares
GROUP BY ALL
