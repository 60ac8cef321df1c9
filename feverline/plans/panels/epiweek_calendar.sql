-- uses: calendar_weeks
SELECT epiweek, epi_year, week_start, week_end,
       max(epiweek) OVER (PARTITION BY epi_year) AS year_last_epiweek,
       date_trunc('week', make_date(epi_year, 1, 7))::DATE - 1 + 7 * (epiweek % 100 - 1)
           AS chart_date
FROM calendar_weeks
WHERE epi_year BETWEEN (SELECT min(epiweek) // 100 FROM weekly_views)
                   AND (SELECT max(epiweek) // 100 FROM weekly_views)
