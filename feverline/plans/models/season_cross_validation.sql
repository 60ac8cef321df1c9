-- uses: observed_pairs
WITH pairs AS (
    SELECT * FROM observed_pairs WHERE quiet
), lines AS (
    SELECT article, held.season, count(*) AS n_train,
           if(min(view_count) < max(view_count), regr_slope(ili, view_count), 0) AS slope,
           avg(ili) - slope * avg(view_count) AS intercept
    FROM (SELECT DISTINCT article, season FROM pairs) AS held JOIN pairs USING (article)
    WHERE pairs.season <> held.season
    GROUP BY article, held.season
)
SELECT article, season, n_train, count(*) AS n_test,
       avg((intercept + slope * view_count - ili) ^ 2) AS mse,
       1 - mse / nullif(var_pop(ili), 0) AS r2
FROM pairs JOIN lines USING (article, season)
WHERE n_train >= 52
GROUP BY article, season, n_train
