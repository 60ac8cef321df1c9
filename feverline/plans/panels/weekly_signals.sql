-- The weekly panel scaled to 0-1 per article, with noisy periods marked and national illness.
-- uses: weekly_views_panel, calendar_weeks, national_ili
SELECT article, epiweek,
       (view_count - min(view_count) OVER own)
           / nullif(max(view_count) OVER own - min(view_count) OVER own, 0) AS x,
       noise_period, ili
FROM weekly_views_panel JOIN calendar_weeks USING (epiweek) LEFT JOIN national_ili USING (epiweek)
WINDOW own AS (PARTITION BY article)
