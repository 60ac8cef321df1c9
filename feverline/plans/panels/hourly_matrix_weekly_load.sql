-- uses: matrix_cells, calendar_days
WITH kept AS (
    SELECT file_name, epiweek, views,
           if(length(series_name) >= 3, lower(series_name[4:]), series_name) AS article
    FROM matrix_cells JOIN calendar_days ON day = hour_ts::DATE
    WHERE epiweek BETWEEN 200750 AND 201409
), spans AS (
    SELECT file_name, min(epiweek) AS first_week, max(epiweek) AS last_week FROM kept GROUP BY ALL
)
SELECT file_name, article, epiweek, coalesce(trunc(sum(views)), 0)::BIGINT AS view_count
FROM (SELECT DISTINCT file_name, article FROM kept)
JOIN spans USING (file_name)
JOIN calendar_weeks ON epiweek BETWEEN first_week AND last_week
LEFT JOIN kept USING (file_name, article, epiweek)
GROUP BY ALL
