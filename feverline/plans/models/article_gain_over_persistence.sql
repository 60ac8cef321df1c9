-- uses: observed_pairs
WITH steps AS (
    SELECT now.article, now.epiweek, now.view_count - earlier.view_count AS x,
           now.ili - earlier.ili AS y
    FROM observed_pairs AS now
    JOIN observed_pairs AS earlier
        ON earlier.article = now.article AND earlier.week_no = now.week_no - 1
    WHERE now.quiet AND earlier.quiet
), lines AS (
    SELECT article, count(*) AS n_train, if(min(x) < max(x), regr_slope(y, x), 0) AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM steps
    WHERE epiweek BETWEEN 200801 AND 201352
    GROUP BY article
)
SELECT article, n_train, count(*) AS n_test, avg(y ^ 2) AS persistence_mse,
       avg((intercept + slope * x - y) ^ 2) AS mse, 1 - mse / nullif(persistence_mse, 0) AS skill
FROM steps JOIN lines USING (article)
WHERE n_train >= 52 AND epiweek BETWEEN 201401 AND 201652
GROUP BY article, n_train
