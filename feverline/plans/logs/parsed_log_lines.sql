-- Every log line with its fields and the first fault that it has apart from its project.
-- uses: decoded_spellings
WITH lines AS (
    SELECT *, string_split(raw_line, ' ') AS fields, split_part(raw_line, ' ', 2) AS raw_title,
           try_strptime(regexp_extract(file_path, '(?:^|/)pagecounts-([0-9]{8})-[^/]*\.gz$', 1),
                        '%Y%m%d')::DATE AS log_date
    FROM pagecount_lines
)
SELECT file_path, arrived_at, log_date, fields[1] AS project, raw_title, decoded_title, title,
       CASE WHEN fields[3] SIMILAR TO '[0-9]+' THEN try_cast(fields[3] AS BIGINT) END AS views,
       CASE WHEN log_date IS NULL THEN 'stray_file'
            WHEN len(fields) < 4 THEN 'too_short'
            WHEN views IS NULL THEN 'bad_views'
            WHEN regexp_matches(decoded_title, '^(Media|Special|Talk|Portal|(User|Project|File'
                 || '|MediaWiki|Template|Help|Category|Wikipedia)(_talk)?):') THEN 'namespace'
            WHEN regexp_matches(decoded_title, '^[a-z]') THEN 'lower_case'
            WHEN regexp_matches(decoded_title, '\.(jpg|gif|png|JPG|GIF|PNG|txt|ico|svg)$')
                THEN 'file_suffix'
            WHEN regexp_matches(decoded_title[2:], 'jpg|gif|png|JPG|GIF|PNG|txt|ico|svg')
                THEN 'file_word'
            WHEN contains(decoded_title, ' ') THEN 'has_space'
            WHEN decoded_title IN ('404_error/', 'Main_Page', 'Hypertext_Transfer_Protocol',
                                   'Favicon.ico', 'Search') THEN 'blacklisted' END AS fault
FROM lines JOIN decoded_spellings USING (raw_title)
