-- uses: weekly_counts, regional_ili, calendar_weeks
WITH scored AS (
    SELECT region_code, article, nullif(corr(view_count, ili), 'NaN') AS r,
           count(view_count + ili) AS n_weeks
    FROM weekly_counts JOIN regional_ili USING (epiweek) JOIN calendar_weeks USING (epiweek)
    WHERE quiet
    GROUP BY ALL
)
SELECT region_code, article,
       (row_number() OVER (PARTITION BY region_code ORDER BY round(r, 9) DESC, article))::INT
           AS article_rank,
       r, n_weeks
FROM scored
WHERE n_weeks >= 52 AND r IS NOT NULL
QUALIFY article_rank <= 5
