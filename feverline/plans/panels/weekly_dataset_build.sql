-- uses: feed_response_records, watched
WITH records AS (
    SELECT * FROM feed_response_records WHERE epiweek BETWEEN 200801 AND 201652
), cells AS (
    SELECT article, epiweek, view_count
    FROM records JOIN watched USING (article)
    WHERE feed = 'wiki'
    QUALIFY row_number() OVER (
        PARTITION BY article, epiweek ORDER BY response_id DESC, record_no DESC) = 1
), illness AS (
    SELECT epiweek, ili FROM records WHERE feed = 'fluview' AND region_code = 'nat'
    QUALIFY row_number() OVER (PARTITION BY epiweek ORDER BY response_id DESC, record_no DESC) = 1
), grid AS (
    SELECT article, unnest((SELECT list(DISTINCT epiweek) FROM cells)) AS epiweek
    FROM (SELECT DISTINCT article FROM cells)
), by_year AS (
    SELECT article, epiweek, view_count IS NULL AS was_missing,
           coalesce(view_count, median(view_count) OVER (PARTITION BY article, epiweek // 100))
               AS filled
    FROM grid LEFT JOIN cells USING (article, epiweek)
)
SELECT article, epiweek,
       trunc(coalesce(filled, median(filled) OVER (PARTITION BY article)))::BIGINT AS view_count,
       was_missing, ili
FROM by_year LEFT JOIN illness USING (epiweek)
