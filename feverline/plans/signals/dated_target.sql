-- The value on the last well-formed line of each date in the ground-truth file.
WITH split AS (
    SELECT line_no, string_split(regexp_replace(raw_line, '\r$', ''), ',') AS f
    FROM dated_target_lines
)
SELECT try_cast(f[1] AS DATE) AS week_end,
       CASE WHEN f[2] SIMILAR TO '-?\d+(\.\d+)?' THEN f[2]::DOUBLE END AS wili
FROM split
WHERE len(f) = 2 AND f[1] SIMILAR TO '\d{4}-\d\d-\d\d' AND week_end IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY week_end)
