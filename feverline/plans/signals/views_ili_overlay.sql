-- uses: weekly_views_panel, national_ili, calendar_weeks
SELECT article, epiweek, week_start,
       (view_count - avg(view_count) OVER own)
           / nullif(max(view_count) OVER own - min(view_count) OVER own, 0) AS scaled_views,
       ili
FROM weekly_views_panel JOIN calendar_weeks USING (epiweek) LEFT JOIN national_ili USING (epiweek)
WHERE epiweek BETWEEN 201101 AND 201401
WINDOW own AS (PARTITION BY article)
