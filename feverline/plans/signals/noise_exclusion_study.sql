-- uses: study_panels
WITH cases AS (
    SELECT 'all_weeks' AS scenario, * FROM study_panels
    WHERE source = 'weekly' OR source = 'hourly' AND epiweek BETWEEN 200750 AND 201401
    UNION ALL
    SELECT 'no_pandemic', * FROM study_panels
    WHERE epiweek BETWEEN 200801 AND 201401 AND noise_period IS DISTINCT FROM 'pandemic'
    UNION ALL
    SELECT 'quiet', * FROM study_panels
    WHERE epiweek BETWEEN 200801 AND 201401 AND noise_period IS NULL
), scored AS (
    SELECT scenario, source, article, count(x + ili) AS n_weeks,
           CASE WHEN count(DISTINCT x) FILTER (ili IS NOT NULL) > 1
                THEN nullif(corr(x, ili), 'NaN') END AS r
    FROM cases
    GROUP BY ALL
)
SELECT scenario, source, article,
       (row_number() OVER (
           PARTITION BY scenario, source ORDER BY round(r, 9) DESC NULLS LAST, article
       ))::INT AS article_rank,
       r, n_weeks
FROM scored
QUALIFY article_rank <= 5
