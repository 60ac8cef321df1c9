-- The distinct names on the watchlist.
SELECT DISTINCT regexp_replace(raw_line, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS article
FROM watchlist_lines
WHERE article <> ''
