-- uses: timed_comments
SELECT epiweek, week_start, count(DISTINCT (comment_id, created_utc)) AS n_comments
FROM timed_comments
GROUP BY ALL
