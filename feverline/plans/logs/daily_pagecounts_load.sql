-- uses: english_requests
SELECT log_date, title, count(*) AS num_entries, sum(views)::BIGINT AS num_requests
FROM english_requests
GROUP BY ALL
