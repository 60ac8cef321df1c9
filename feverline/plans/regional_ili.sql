-- Each region's illness for each week as last revised.
SELECT region_code, epiweek, issue, ili, wili
FROM ili_records
QUALIFY row_number() OVER (
    PARTITION BY region_code, epiweek ORDER BY issue DESC, record_id DESC) = 1
