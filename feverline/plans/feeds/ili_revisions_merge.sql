-- uses: regional_ili, feed_response_records
WITH fetched AS (
    SELECT region_code, epiweek, issue, ili, wili
    FROM feed_response_records
    WHERE feed = 'fluview' AND region_code IS NOT NULL AND epiweek IS NOT NULL
      AND issue IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY region_code, epiweek
        ORDER BY issue DESC, response_id DESC, record_no DESC) = 1
), decided AS (
    SELECT region_code, epiweek, s, f,
           CASE WHEN s.issue IS NULL THEN 'inserted'
                WHEN f.issue IS NULL THEN 'untouched'
                WHEN f.issue >= s.issue THEN 'replaced'
                ELSE 'stale' END AS outcome,
           CASE WHEN outcome IN ('inserted', 'replaced') THEN f ELSE s END AS kept
    FROM regional_ili AS s FULL JOIN fetched AS f USING (region_code, epiweek)
)
SELECT region_code, epiweek, kept.issue, kept.ili, kept.wili, outcome FROM decided
