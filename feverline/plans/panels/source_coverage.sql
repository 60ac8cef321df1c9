-- uses: hourly_articles
SELECT article, count(h.epiweek) AS hourly_weeks, count(w.epiweek) AS weekly_weeks,
       count(*) FILTER (h.epiweek = w.epiweek) AS common_weeks,
       min(epiweek) FILTER (h.epiweek = w.epiweek) AS first_common,
       max(epiweek) FILTER (h.epiweek = w.epiweek) AS last_common
FROM (SELECT DISTINCT article, epiweek FROM hourly_articles) AS h
FULL JOIN (SELECT DISTINCT article, epiweek FROM weekly_views) AS w USING (article, epiweek)
GROUP BY ALL
