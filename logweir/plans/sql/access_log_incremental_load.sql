-- uses: parse_access_logs
SELECT file_path,
       CASE WHEN max(delivered_at) < TIMESTAMPTZ '2024-02-28 00:00:00+00' THEN 1
            WHEN max(delivered_at) < TIMESTAMPTZ '2024-03-02 00:00:00+00' THEN 2
            ELSE 3 END AS run_no,
       count(*) AS total_lines,
       count(*) FILTER (line_text = '') AS empty_lines,
       count(*) FILTER (line_text <> '' AND reason IS NULL) AS loaded_rows,
       count(reason) AS rejected_lines
FROM log_lines LEFT JOIN parse_access_logs USING (file_path, line_no)
WHERE starts_with(file_path, 'stdout/')
GROUP BY file_path
