-- uses: timed_comments
WITH counts AS (
    SELECT epiweek, count(comment_id) AS n_comments,
           (SELECT count(*) FROM timed_comments WHERE year(day) = epi_year) AS year_total
    FROM calendar_weeks LEFT JOIN timed_comments USING (epiweek)
    WHERE epi_year BETWEEN (SELECT min(epiweek) // 100 FROM timed_comments)
                       AND (SELECT max(epiweek) // 100 FROM timed_comments)
    GROUP BY epiweek, epi_year
)
SELECT *, n_comments / nullif(year_total, 0) AS year_share FROM counts
