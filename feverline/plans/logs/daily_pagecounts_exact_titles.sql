-- uses: parsed_log_lines
SELECT log_date, lower(decoded_title) AS title, count(*) AS num_entries,
       sum(views)::BIGINT AS num_requests
FROM parsed_log_lines
WHERE project = 'en' AND (fault IS NULL OR fault = 'file_word' AND NOT contains(decoded_title, ' '))
GROUP BY ALL
