WITH bodies AS (
    SELECT response_id, project[:-11] AS language,
           CASE WHEN try(json_type(json_body)) = 'OBJECT' THEN json_body END AS body
    FROM daily_view_responses
    WHERE ends_with(project, '.wikipedia')
), days AS (
    SELECT response_id, language, entry.id AS day_no, try_cast(entry.key AS DATE) AS view_date,
           entry.value AS articles
    FROM bodies, json_each(body) AS entry
    WHERE entry.key SIMILAR TO '201[56]-\d\d-\d\d' AND entry.type = 'OBJECT'
)
SELECT language, cell.key AS article, view_date,
       CASE WHEN cell.type LIKE '%BIGINT' THEN try_cast(cell.value AS BIGINT) END AS view_count
FROM days, json_each(articles) AS cell
WHERE view_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY language, cell.key, view_date
    ORDER BY response_id DESC, day_no DESC, cell.id DESC) = 1
