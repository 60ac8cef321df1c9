-- uses: hourly_epiweek_panel, weekly_views_panel
SELECT article, epiweek, h.view_count AS hourly_count, w.view_count AS weekly_count, origin,
       h.view_count - w.view_count AS difference
FROM hourly_epiweek_panel AS h JOIN weekly_views_panel AS w USING (article, epiweek)
