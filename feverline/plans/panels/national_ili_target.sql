-- uses: national_ili, calendar_weeks
SELECT epiweek, week_start, issue, ili
FROM national_ili JOIN calendar_weeks USING (epiweek)
WHERE epiweek BETWEEN 200750 AND 201652
