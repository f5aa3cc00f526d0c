-- uses: parse_access_logs
SELECT file_path, line_no, status, body_bytes_sent FROM parse_access_logs WHERE remote_addr IS NOT NULL
