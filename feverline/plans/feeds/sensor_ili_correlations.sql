WITH newest AS (
    SELECT feed, coalesce(signal_name, '') AS name, location_code, epiweek, feed_value
    FROM feed_records
    QUALIFY row_number() OVER (
        PARTITION BY feed, name, location_code, epiweek
        ORDER BY issue DESC NULLS LAST, record_id DESC) = 1
), illness AS (
    SELECT location_code, epiweek, feed_value AS ili FROM newest WHERE feed = 'ilinet' AND name = ''
)
SELECT feed, name AS signal_name, location_code, count(feed_value + ili) AS n_weeks,
       nullif(corr(feed_value, ili), 'NaN') AS r
FROM newest LEFT JOIN illness USING (location_code, epiweek)
WHERE feed IN ('sensors', 'signals', 'gft', 'ght', 'cdc')
GROUP BY ALL
