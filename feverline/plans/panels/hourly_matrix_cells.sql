-- uses: matrix_cells
SELECT file_name, series_name, hour_ts, trunc(sum(views))::BIGINT AS view_count
FROM matrix_cells
GROUP BY file_name, column_no, series_name, hour_ts
