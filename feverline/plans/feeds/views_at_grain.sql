-- uses: hourly_articles, watched
SELECT 'date' AS grain, article, strftime(day, '%Y%m%d')::INT AS period,
       coalesce(sum(view_count), 0)::BIGINT AS view_count
FROM hourly_articles JOIN watched USING (article)
WHERE day BETWEEN '2011-01-01' AND '2014-01-04'
  AND (hour(hour_ts) = 0 OR hour(hour_ts) BETWEEN 8 AND 17)
GROUP BY ALL
UNION ALL
SELECT 'epiweek', article, epiweek, coalesce(sum(view_count), 0)::BIGINT
FROM hourly_articles JOIN watched USING (article)
WHERE epiweek BETWEEN 200801 AND 201352 AND hour(hour_ts) >= 18
GROUP BY ALL
