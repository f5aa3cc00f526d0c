-- uses: parse_access_logs
SELECT * EXCLUDE (reason) FROM parse_access_logs WHERE reason IS NULL
