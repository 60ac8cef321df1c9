-- uses: observed_pairs
WITH ranked AS (
    SELECT season, article, count(*) AS n_weeks, corr(view_count, ili) AS r,
           row_number() OVER (PARTITION BY season ORDER BY round(r, 9) DESC, article) AS place
    FROM observed_pairs
    WHERE quiet
    GROUP BY season, article
    HAVING n_weeks >= 20 AND min(view_count) < max(view_count) AND min(ili) < max(ili)
)
SELECT now.season * 100 + 40 AS range_start, now.article, now.n_weeks, now.r,
       now.place AS article_rank, before.place AS previous_rank,
       count(*) FILTER (now.place <= 5) OVER (PARTITION BY now.article) AS n_top
FROM ranked AS now
LEFT JOIN ranked AS before ON before.article = now.article AND before.season = now.season - 1
