-- uses: published_versions, calendar_weeks
SELECT v.*
FROM published_versions AS v
JOIN calendar_weeks AS observed ON observed.epiweek = v.epiweek
JOIN calendar_weeks AS published ON published.epiweek = v.issue
WHERE published.week_start - observed.week_start = 14
