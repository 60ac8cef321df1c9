-- The weeks in which an article has a count and the nation has an illness value.
-- uses: weekly_counts, national_ili, calendar_weeks
SELECT article, epiweek, week_no, season, quiet, view_count, ili
FROM weekly_counts JOIN national_ili USING (epiweek) JOIN calendar_weeks USING (epiweek)
WHERE view_count IS NOT NULL AND ili IS NOT NULL
