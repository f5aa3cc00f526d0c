-- uses: envelopes
SELECT file_path, line_no, payload, insert_id
FROM envelopes
WHERE starts_with(file_path, 'stdout/') AND line_text <> ''
