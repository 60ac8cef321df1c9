-- uses: observed_pairs
SELECT article, count(ili) AS n_all, nullif(corr(view_count, ili), 'NaN') AS r_all,
       count(ili) FILTER (quiet) AS n_quiet,
       nullif(corr(view_count, ili) FILTER (quiet), 'NaN') AS r_quiet
FROM (SELECT DISTINCT article FROM weekly_views) LEFT JOIN observed_pairs USING (article)
GROUP BY article
