-- uses: parsed_log_lines
SELECT file_path,
       CASE WHEN fault IN ('stray_file', 'too_short') THEN fault
            WHEN project <> 'en' THEN 'other_project'
            ELSE coalesce(fault, 'kept') END AS status,
       count(*) AS n_lines
FROM parsed_log_lines
GROUP BY ALL
