-- uses: watched, weekly_counts, calendar_weeks
WITH grid AS (
    SELECT article, unnest((SELECT list(epiweek) FROM calendar_weeks
                            WHERE epi_year BETWEEN 2008 AND 2016)) AS epiweek
    FROM watched
)
SELECT article, epiweek // 100 AS epi_year, min(epiweek) AS first_epiweek,
       max(epiweek) AS last_epiweek, count(view_count) AS n_observed,
       count(c.epiweek) - count(view_count) AS n_null, count(*) - count(c.epiweek) AS n_absent
FROM grid LEFT JOIN weekly_counts AS c USING (article, epiweek)
GROUP BY ALL
