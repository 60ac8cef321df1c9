-- uses: timed_comments
WITH dated AS (
    SELECT forum, year(day)::INT AS year, comment_id FROM timed_comments WHERE forum IS NOT NULL
), lives AS (
    SELECT forum, unnest(generate_series(min(year), max(year)))::INT AS year FROM dated
    GROUP BY forum
)
SELECT forum, year, count(comment_id) AS year_total
FROM lives LEFT JOIN dated USING (forum, year)
GROUP BY ALL
