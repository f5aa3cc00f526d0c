-- uses: parse_attempts, filter_valid_logs
SELECT * EXCLUDE (is_lenient, reason)
FROM parse_attempts ANTI JOIN filter_valid_logs USING (file_path, line_no)
WHERE is_lenient AND reason IS NULL
