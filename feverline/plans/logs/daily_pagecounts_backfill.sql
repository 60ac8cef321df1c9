-- uses: english_requests
SELECT log_date, title, count(*) AS num_entries, sum(views)::BIGINT AS num_requests
FROM english_requests
WHERE arrived_at < log_date + INTERVAL 48 HOUR OR log_date IN ('2008-01-04', '2008-01-05')
GROUP BY ALL
