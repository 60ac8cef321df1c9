-- Every epiweek of 1990-2040, counted from the Sunday on or before each 4 January.
WITH years AS (
    SELECT year, make_date(year, 1, 4) - dayofweek(make_date(year, 1, 4))::INT AS first_day
    FROM range(1990, 2042) AS t(year)
), spans AS (
    SELECT *, (lead(first_day) OVER (ORDER BY year) - first_day) // 7 AS n_weeks FROM years
)
SELECT (year * 100 + week + 1)::INT AS epiweek, year::INT AS epi_year,
       first_day + 7 * week::INT AS week_start, week_start + 6 AS week_end,
       (CASE WHEN week + 1 >= 40 THEN year ELSE year - 1 END)::INT AS season,
       (row_number() OVER (ORDER BY year, week))::INT AS week_no,
       CASE WHEN epiweek BETWEEN 200914 AND 200939 THEN 'pandemic'
            WHEN epiweek BETWEEN 201250 AND 201310 THEN 'preseason' END AS noise_period,
       noise_period IS NULL AS quiet
FROM spans, unnest(range(n_weeks)) AS t(week)
