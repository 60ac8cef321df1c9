-- uses: published_versions
SELECT *
FROM published_versions
WHERE issue <= 201552
QUALIFY issue = max(issue) OVER (PARTITION BY feed, location_code, epiweek)
