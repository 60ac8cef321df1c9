-- uses: weekly_views_panel, national_ili
WITH scored AS (
    SELECT article, nullif(corr(view_count, ili), 'NaN') AS r, count(view_count + ili) AS n_weeks
    FROM weekly_views_panel LEFT JOIN national_ili USING (epiweek)
    WHERE epiweek BETWEEN 200750 AND 201409
    GROUP BY article
)
SELECT article,
       (row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, article))::INT AS article_rank,
       r, n_weeks
FROM scored
QUALIFY article_rank <= 10
