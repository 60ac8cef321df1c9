-- uses: published_versions, calendar_weeks
WITH finals AS (
    SELECT * FROM published_versions
    QUALIFY issue = max(issue) OVER (PARTITION BY feed, location_code, epiweek)
)
SELECT feed, published.week_no - observed.week_no AS lag_weeks, count(*) AS n_versions,
       avg(e.feed_value) AS mean_early, avg(f.feed_value) AS mean_final,
       avg(abs(e.feed_value - f.feed_value)) AS mean_abs_revision
FROM published_versions AS e
JOIN finals AS f USING (feed, location_code, epiweek)
JOIN calendar_weeks AS observed ON observed.epiweek = e.epiweek
JOIN calendar_weeks AS published ON published.epiweek = e.issue
WHERE e.issue < f.issue AND e.feed_value IS NOT NULL AND f.feed_value IS NOT NULL
GROUP BY ALL
