-- uses: observed_pairs
WITH lines AS (
    SELECT article, regr_slope(view_count, ili) AS slope,
           regr_intercept(view_count, ili) AS intercept
    FROM observed_pairs
    GROUP BY article
    HAVING count(*) >= 52 AND abs(nullif(corr(view_count, ili), 'NaN')) < 0.999999
), residuals AS (
    SELECT article, epiweek, view_count - intercept - slope * ili AS residual
    FROM observed_pairs JOIN lines USING (article)
), excesses AS (
    SELECT epiweek, residual / sqrt(avg(residual ^ 2) OVER (PARTITION BY article)) AS excess
    FROM residuals
)
SELECT epiweek, count(*) AS n_articles, count(*) FILTER (excess > 3) AS n_spiking,
       avg(excess) AS mean_excess
FROM excesses
GROUP BY epiweek
