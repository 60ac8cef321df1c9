-- uses: weekly_counts, national_ili, calendar_weeks
WITH counts AS (
    SELECT article, epiweek, week_no, view_count, ili, if(ili IS NULL, NULL, view_count) AS x
    FROM weekly_counts JOIN calendar_weeks USING (epiweek) LEFT JOIN national_ili USING (epiweek)
    WHERE view_count IS NOT NULL
), fits AS (
    SELECT article, epiweek, week_no, ili,
           avg(ili) OVER past + (view_count - avg(x) OVER past)
               * if(min(x) OVER past < max(x) OVER past, regr_slope(ili, x) OVER past, 0) AS guess
    FROM counts
    WINDOW past AS (
        PARTITION BY article ORDER BY week_no RANGE BETWEEN 104 PRECEDING AND 1 PRECEDING)
    QUALIFY count(x) OVER past >= 52
), eligible AS (
    SELECT *, round(avg((guess - ili) ^ 2) OVER past, 9) AS mse
    FROM fits
    WINDOW past AS (
        PARTITION BY article ORDER BY week_no RANGE BETWEEN 104 PRECEDING AND 1 PRECEDING)
    QUALIFY count(ili) OVER past >= 52
), estimates AS (
    SELECT epiweek, week_no, ili AS actual, avg(guess) AS predicted,
           string_agg(article, '|' ORDER BY mse, article) AS articles
    FROM (FROM eligible QUALIFY row_number() OVER (PARTITION BY epiweek ORDER BY mse, article) <= 5)
    GROUP BY ALL
), histories AS (
    SELECT *, count(actual) OVER past AS n,
           list_sort(list(abs(predicted - actual)) OVER past, 'ASC', 'NULLS LAST') AS errors
    FROM estimates
    WINDOW past AS (ORDER BY week_no RANGE BETWEEN 104 PRECEDING AND 1 PRECEDING)
)
SELECT epiweek, articles, predicted, if(n >= 52, errors[(9 * n + 9) // 10], NULL) AS margin, actual
FROM histories
