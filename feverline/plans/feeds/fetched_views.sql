-- The latest complete view record of each article and week in the responses.
-- uses: feed_response_records
SELECT article, epiweek, view_count, response_id
FROM feed_response_records
WHERE feed = 'wiki' AND article IS NOT NULL AND epiweek IS NOT NULL AND view_count IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY article, epiweek ORDER BY response_id DESC, record_no DESC) = 1
