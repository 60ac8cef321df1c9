-- uses: timed_comments
SELECT row_number() OVER (ORDER BY created_utc, comment_id) AS row_no, comment_id, created_at,
       epiweek
FROM timed_comments
