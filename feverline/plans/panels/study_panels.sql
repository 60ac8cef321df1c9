-- uses: weekly_signals, hourly_epiweek_panel
WITH archive AS (
    SELECT 'hourly' AS source, article, epiweek,
           (view_count - min(view_count) OVER own)
               / nullif(max(view_count) OVER own - min(view_count) OVER own, 0) AS x
    FROM hourly_epiweek_panel
    WINDOW own AS (PARTITION BY article)
    UNION ALL
    SELECT 'relative', part.article, part.epiweek, part.view_count / nullif(whole.view_count, 0)
    FROM hourly_epiweek_panel AS part
    LEFT JOIN hourly_epiweek_panel AS whole ON whole.article = 'en' AND whole.epiweek = part.epiweek
    WHERE part.article <> 'en'
)
SELECT 'weekly' AS source, * FROM weekly_signals
UNION ALL
SELECT source, article, epiweek, x, noise_period, ili
FROM archive JOIN calendar_weeks USING (epiweek) LEFT JOIN national_ili USING (epiweek)
