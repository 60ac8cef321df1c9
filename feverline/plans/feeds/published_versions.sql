-- The value of every revised feed's week in every issue that published it.
WITH records AS (
    SELECT record_id, feed, location_code, epiweek, issue, feed_value
    FROM feed_records
    WHERE feed IN ('ilinet', 'flusurv', 'nidss_flu') AND issue IS NOT NULL
    UNION ALL
    SELECT record_id, 'fluview', region_code, epiweek, issue, ili FROM ili_records
)
SELECT feed, location_code, epiweek, issue, feed_value
FROM records
QUALIFY row_number() OVER (
    PARTITION BY feed, location_code, epiweek, issue ORDER BY record_id DESC) = 1
