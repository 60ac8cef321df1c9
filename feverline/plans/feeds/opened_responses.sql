-- Every response with its body, if that is a JSON object, and its result, if that is an integer.
WITH bodies AS (
    SELECT *, CASE WHEN try(json_type(json_body)) = 'OBJECT' THEN json_body END AS body
    FROM feed_responses
)
SELECT *, CASE WHEN json_type(body, '$.result') LIKE '%BIGINT'
               THEN try_cast(body ->> '$.result' AS BIGINT) END AS result
FROM bodies
