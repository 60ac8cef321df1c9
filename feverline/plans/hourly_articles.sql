-- The hourly archive with the weekly feed's article names and with epiweeks.
-- uses: calendar_days
SELECT series_name, hour_ts, view_count, day, epiweek, week_end,
       CASE WHEN length(series_name) >= 3 THEN lower(series_name[4:]) ELSE series_name END
           AS article
FROM hourly_views JOIN calendar_days ON day = hour_ts::DATE
