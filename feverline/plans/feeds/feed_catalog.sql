WITH records AS (
    SELECT 'feed_records' AS table_name, feed, location_code AS series, epiweek, issue, feed_value
    FROM feed_records
    UNION ALL SELECT 'ili_records', 'fluview', region_code, epiweek, issue, ili FROM ili_records
    UNION ALL SELECT 'weekly_views', 'wiki', article, epiweek, NULL, view_count FROM weekly_views
)
SELECT table_name, feed, count(*) AS n_rows, count(*) - count(feed_value) AS n_null_values,
       count(DISTINCT series) AS n_keys, count(DISTINCT epiweek) AS n_weeks,
       min(epiweek) AS first_epiweek, max(epiweek) AS last_epiweek, max(issue) AS last_issue
FROM records
GROUP BY ALL
