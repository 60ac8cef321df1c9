-- uses: observed_pairs
WITH fits AS (
    SELECT article, epiweek, ili, count(*) OVER past AS n,
           avg(ili) OVER past + (view_count - avg(view_count) OVER past)
               * if(min(view_count) OVER past < max(view_count) OVER past,
                    regr_slope(ili, view_count) OVER past, 0) AS predicted
    FROM observed_pairs
    WINDOW past AS (
        PARTITION BY article ORDER BY week_no RANGE BETWEEN 104 PRECEDING AND 1 PRECEDING)
)
SELECT article, count(*) AS n_predictions, min(epiweek) AS first_epiweek,
       avg((predicted - ili) ^ 2) AS mse, 1 - mse / nullif(var_pop(ili), 0) AS r2
FROM fits
WHERE n >= 52
GROUP BY article
