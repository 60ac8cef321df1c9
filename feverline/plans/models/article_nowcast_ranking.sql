-- uses: study_panels
WITH signals AS (
    SELECT * FROM study_panels WHERE noise_period IS NULL AND source <> 'hourly'
), pairs AS (
    SELECT * FROM signals WHERE x IS NOT NULL AND ili IS NOT NULL
), lines AS (
    SELECT source, article, count(*) AS n, if(min(x) < max(x), regr_slope(ili, x), 0) AS slope,
           avg(ili) - slope * avg(x) AS intercept
    FROM pairs
    WHERE epiweek BETWEEN 200751 AND 201152
    GROUP BY source, article
), scored AS (
    SELECT source, article, coalesce(n, 0) AS n_train, count(ili) AS n_test, slope, intercept,
           avg((intercept + slope * x - ili) ^ 2) AS mse, 1 - mse / nullif(var_pop(ili), 0) AS r2
    FROM (SELECT DISTINCT source, article FROM signals)
    LEFT JOIN lines USING (source, article)
    LEFT JOIN (SELECT * FROM pairs WHERE epiweek BETWEEN 201201 AND 201408) USING (source, article)
    GROUP BY source, article, n, slope, intercept
)
SELECT *, row_number() OVER (
           PARTITION BY source ORDER BY round(r2, 9) DESC NULLS LAST, article) AS model_rank
FROM scored
