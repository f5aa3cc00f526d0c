-- uses: parse_access_logs, envelopes
SELECT file_path, line_no, reason, coalesce(payload, line_text) AS raw_text
FROM parse_access_logs JOIN envelopes USING (file_path, line_no)
WHERE reason IS NOT NULL
