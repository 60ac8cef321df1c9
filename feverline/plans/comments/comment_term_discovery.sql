-- uses: calendar_days, national_ili
WITH comments AS (
    SELECT epiweek, ili,
           list_distinct([lower(word) FOR word IN regexp_extract_all(body_text, '\pL+')]) AS terms
    FROM forum_comments
    JOIN calendar_days ON day = make_timestamp(created_utc * 1000000)::DATE
    JOIN national_ili USING (epiweek)
    WHERE body_text IS NOT NULL AND ili IS NOT NULL
), weeks AS (
    SELECT epiweek, ili, count(*) AS total FROM comments GROUP BY ALL
), uses AS (
    SELECT epiweek, term, count(*) AS n
    FROM (SELECT epiweek, unnest(terms) AS term FROM comments)
    GROUP BY ALL
), grid AS (
    SELECT term, unnest((SELECT list(epiweek) FROM weeks)) AS epiweek
    FROM (SELECT DISTINCT term FROM uses)
)
SELECT term, sum(n)::BIGINT AS n_comments, count(n) AS weeks_seen,
       nullif(corr(coalesce(n, 0) / total, ili), 'NaN') AS r
FROM grid JOIN weeks USING (epiweek) LEFT JOIN uses USING (term, epiweek)
GROUP BY term
