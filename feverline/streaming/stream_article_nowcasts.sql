-- uses: observed_pairs
WITH lines AS (
    SELECT article,
           if(min(view_count) < max(view_count), regr_slope(ili, view_count), 0) AS slope,
           avg(ili) - slope * avg(view_count) AS intercept
    FROM observed_pairs
    WHERE quiet AND epiweek BETWEEN 200801 AND 201352
    GROUP BY article
    HAVING count(*) >= 52
)
SELECT article, epiweek, view_count, intercept + slope * view_count AS predicted
FROM weekly_counts JOIN lines USING (article)
WHERE epiweek >= 201401
