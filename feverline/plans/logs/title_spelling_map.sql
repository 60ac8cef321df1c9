-- uses: english_requests
SELECT raw_title, decoded_title, title, count(*) AS n_lines, sum(views)::BIGINT AS view_count,
       count(*) OVER (PARTITION BY title) AS n_spellings
FROM english_requests
GROUP BY raw_title, decoded_title, title
