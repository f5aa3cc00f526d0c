-- Every raw line with the string members of its envelope; of repeated keys the last counts.
WITH members AS (
    SELECT file_path, line_no, key, if(type = 'VARCHAR', value ->> '$', NULL) AS text
    FROM log_lines, json_each(if(json_valid(line_text), line_text, '{}'))
    QUALIFY row_number() OVER (PARTITION BY file_path, line_no, key ORDER BY id DESC) = 1
)
SELECT file_path, line_no, delivered_at, line_text,
       max(text) FILTER (key = 'textPayload') AS payload,
       max(text) FILTER (key = 'insertId') AS insert_id
FROM log_lines LEFT JOIN members USING (file_path, line_no)
GROUP BY ALL
