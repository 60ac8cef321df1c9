-- uses: weekly_counts, national_ili, calendar_weeks
WITH reading AS (
    SELECT article, season, count(*) AS n_weeks,
           first(epiweek ORDER BY view_count DESC, epiweek) AS views_peak,
           first(week_no ORDER BY view_count DESC, epiweek) AS views_no
    FROM weekly_counts JOIN calendar_weeks USING (epiweek)
    WHERE view_count IS NOT NULL
    GROUP BY ALL
), illness AS (
    SELECT season, first(epiweek ORDER BY ili DESC, epiweek) AS ili_peak,
           first(week_no ORDER BY ili DESC, epiweek) AS ili_no
    FROM national_ili JOIN calendar_weeks USING (epiweek)
    WHERE ili IS NOT NULL
    GROUP BY ALL
)
SELECT article, season, n_weeks, views_peak, ili_peak, ili_no - views_no AS lead_weeks
FROM reading LEFT JOIN illness USING (season)
