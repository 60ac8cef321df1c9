-- uses: weekly_signals
WITH shifted AS (
    SELECT article, epiweek, ili, lag(x) OVER (PARTITION BY article ORDER BY epiweek) AS x
    FROM weekly_signals
    WHERE noise_period IS NULL
), pairs AS (
    SELECT * FROM shifted WHERE x IS NOT NULL AND ili IS NOT NULL
), lines AS (
    SELECT article, count(*) AS n, if(min(x) < max(x), regr_slope(ili, x), 0) AS slope,
           avg(ili) - slope * avg(x) AS intercept
    FROM pairs
    WHERE epiweek BETWEEN 200801 AND 201401
    GROUP BY article
), scored AS (
    SELECT article, coalesce(n, 0) AS n_train, count(ili) AS n_test, slope, intercept,
           avg((intercept + slope * x - ili) ^ 2) AS mse, 1 - mse / nullif(var_pop(ili), 0) AS r2
    FROM (SELECT DISTINCT article FROM shifted)
    LEFT JOIN lines USING (article)
    LEFT JOIN (SELECT * FROM pairs WHERE epiweek BETWEEN 201401 AND 201652) USING (article)
    GROUP BY article, n, slope, intercept
)
SELECT *, row_number() OVER (ORDER BY round(r2, 9) DESC NULLS LAST, article) AS model_rank
FROM scored
