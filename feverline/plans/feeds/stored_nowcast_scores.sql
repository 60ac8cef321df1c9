WITH newest AS (
    SELECT * FROM feed_records
    QUALIFY row_number() OVER (
        PARTITION BY feed, location_code, epiweek
        ORDER BY issue DESC NULLS LAST, record_id DESC) = 1
)
SELECT guess.feed, location_code, count(*) AS n_weeks,
       avg((guess.feed_value - truth.feed_value) ^ 2) AS mse,
       1 - mse / nullif(var_pop(truth.feed_value), 0) AS r2
FROM newest AS guess JOIN newest AS truth USING (location_code, epiweek)
WHERE guess.feed IN ('nowcast', 'stateili', 'forecast') AND truth.feed = 'ilinet'
  AND guess.feed_value IS NOT NULL AND truth.feed_value IS NOT NULL
GROUP BY guess.feed, location_code
