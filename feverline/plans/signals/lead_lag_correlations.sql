-- uses: weekly_counts, national_ili, calendar_weeks
WITH leads AS (
    SELECT article, if(quiet, view_count, NULL) AS views, week_no,
           unnest([0, 1, 2, 3, 4]) AS lead_weeks
    FROM weekly_counts JOIN calendar_weeks USING (epiweek)
), illness AS (
    SELECT week_no AS later, ili FROM national_ili JOIN calendar_weeks USING (epiweek) WHERE quiet
), scored AS (
    SELECT article, lead_weeks, count(views + ili) AS n_weeks, nullif(corr(views, ili), 'NaN') AS r
    FROM leads LEFT JOIN illness ON later = week_no + lead_weeks
    GROUP BY ALL
)
SELECT *, r IS NOT NULL AND row_number() OVER (
           PARTITION BY article ORDER BY round(r, 9) DESC NULLS LAST, lead_weeks) = 1 AS is_best
FROM scored
