-- Every day with its epiweek.
-- uses: calendar_weeks
SELECT *, week_start + unnest(range(7))::INT AS day FROM calendar_weeks
