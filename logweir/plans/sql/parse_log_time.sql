-- uses: parse_access_logs
SELECT file_path, line_no, time_local, epoch(time_local)::BIGINT AS epoch_seconds
FROM parse_access_logs
WHERE remote_addr IS NOT NULL
