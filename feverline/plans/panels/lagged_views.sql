-- uses: weekly_counts, calendar_weeks
WITH kept AS (SELECT * FROM weekly_counts JOIN calendar_weeks USING (epiweek) WHERE quiet)
SELECT now.article, now.epiweek, now.view_count,
       lag(now.view_count) OVER (PARTITION BY now.article ORDER BY now.epiweek)
           AS previous_row_count,
       earlier.view_count AS previous_week_count
FROM kept AS now
LEFT JOIN kept AS earlier ON earlier.article = now.article AND earlier.week_no = now.week_no - 1
