-- uses: english_requests
SELECT title, epiweek, count(DISTINCT log_date) AS n_days, sum(views)::BIGINT AS view_count,
       sum(views) / nullif(sum(sum(views)) OVER (PARTITION BY epiweek), 0) AS project_share
FROM english_requests
GROUP BY title, epiweek
