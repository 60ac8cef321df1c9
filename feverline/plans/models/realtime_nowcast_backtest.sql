-- uses: observed_pairs
WITH issued AS (
    SELECT week.week_no, issue.week_no AS issue_no, record_id, ili,
           week.week_no + unnest(range(1, 105)) AS now_no
    FROM ili_records JOIN calendar_weeks AS week USING (epiweek)
    JOIN calendar_weeks AS issue ON issue.epiweek = ili_records.issue
    WHERE region_code = 'nat'
), known AS (
    SELECT week_no, now_no, ili FROM issued WHERE issue_no < now_no
    QUALIFY row_number() OVER (
        PARTITION BY week_no, now_no ORDER BY issue_no DESC, record_id DESC) = 1
), lines AS (
    SELECT article, now_no, avg(view_count) AS mean_x, avg(ili) AS mean_y,
           if(min(view_count) < max(view_count), regr_slope(ili, view_count), 0) AS slope
    FROM weekly_counts JOIN calendar_weeks USING (epiweek) JOIN known USING (week_no)
    WHERE view_count IS NOT NULL AND ili IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 52
), fits AS (
    SELECT article, epiweek, week_no AS now_no, view_count, ili,
           avg(ili) OVER past + (view_count - avg(view_count) OVER past)
               * if(min(view_count) OVER past < max(view_count) OVER past,
                    regr_slope(ili, view_count) OVER past, 0) AS revised
    FROM observed_pairs
    WINDOW past AS (
        PARTITION BY article ORDER BY week_no RANGE BETWEEN 104 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER past >= 52
)
SELECT article, count(*) AS n_predictions, min(epiweek) AS first_epiweek,
       avg((mean_y + slope * (view_count - mean_x) - ili) ^ 2) AS realtime_mse,
       avg((revised - ili) ^ 2) AS revised_mse,
       if(revised_mse >= 1e-9, realtime_mse / revised_mse, NULL) AS mse_ratio
FROM fits JOIN lines USING (article, now_no)
GROUP BY article
