-- uses: timed_comments
WITH counts AS (
    SELECT w.epiweek, w.week_start, count(created_at) AS n_comments,
           (SELECT count(*) FROM timed_comments WHERE year(day) = w.epi_year) AS year_total
    FROM calendar_weeks AS w
    LEFT JOIN timed_comments
        ON created_at BETWEEN w.week_start AND w.week_end + INTERVAL 23 HOUR
    WHERE w.epi_year BETWEEN 2008 AND 2016
    GROUP BY w.epiweek, w.week_start, w.epi_year
)
SELECT *, n_comments / nullif(year_total, 0) AS year_share FROM counts
