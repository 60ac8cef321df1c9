-- uses: timed_comments
SELECT 'date' AS grain, forum, strftime(day, '%Y%m%d')::INT AS period, count(*) AS n_comments
FROM timed_comments WHERE forum IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'epiweek', forum, epiweek, count(*) FROM timed_comments WHERE forum IS NOT NULL GROUP BY ALL
