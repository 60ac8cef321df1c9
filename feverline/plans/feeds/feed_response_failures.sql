-- uses: opened_responses
SELECT response_id, feed, request_params,
       CASE WHEN body IS NULL THEN 'unreadable'
            WHEN result IS NULL THEN 'no_result'
            ELSE 'error' END AS reason,
       CASE WHEN body IS NULL THEN 0 ELSE try_cast(result AS INT) END AS result_code,
       body ->> '$.message' AS message
FROM opened_responses
WHERE result IS DISTINCT FROM 1
