SELECT record_id, feed, signal_name, location_code, epiweek, issue, feed_value,
       count(*) OVER week AS n_versions
FROM feed_records
WINDOW week AS (PARTITION BY feed, signal_name, location_code, epiweek)
QUALIFY row_number() OVER (week ORDER BY issue DESC NULLS LAST, record_id DESC) = 1
