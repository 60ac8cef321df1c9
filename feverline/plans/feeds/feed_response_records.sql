-- uses: opened_responses
WITH arrays AS (
    SELECT response_id, feed, json_extract(body, '$.epidata[*]') AS items
    FROM opened_responses
    WHERE result = 1
), elements AS (
    SELECT response_id, feed, generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS item
    FROM arrays
)
SELECT response_id, record_no, feed, item ->> '$.article' AS article,
       item ->> '$.region' AS region_code,
       CASE WHEN json_type(item, '$.epiweek') LIKE '%BIGINT'
            THEN try_cast(item ->> '$.epiweek' AS INT) END AS epiweek,
       CASE WHEN json_type(item, '$.issue') LIKE '%BIGINT'
            THEN try_cast(item ->> '$.issue' AS INT) END AS issue,
       CASE WHEN json_type(item, '$.count') LIKE '%BIGINT'
            THEN try_cast(item ->> '$.count' AS BIGINT) END AS view_count,
       CASE WHEN json_type(item, '$.ili') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (item ->> '$.ili')::DOUBLE END AS ili,
       CASE WHEN json_type(item, '$.wili') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (item ->> '$.wili')::DOUBLE END AS wili
FROM elements
