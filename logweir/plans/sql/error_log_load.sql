-- uses: envelopes
WITH entries AS (
    SELECT file_path, line_no,
           regexp_extract(
               payload, '^(\d{4}/\d\d/\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) \[([a-z]+)\] \d+#\d+: (.*)$',
               ['clock', 'level', 'rest']
           ) AS e,
           regexp_extract(
               e['rest'], '^(\*)\d+ (.*?), client: ([^,]*), server: [^,]*, request: "(.*)"$',
               ['star', 'message', 'client', 'request']
           ) AS r
    FROM envelopes
    WHERE starts_with(file_path, 'stderr/')
)
SELECT file_path, line_no,
       try_strptime(e.clock, '%Y/%m/%d %H:%M:%S') AT TIME ZONE 'UTC' AS logged_at,
       e.level AS log_level,
       if(r.star = '*', r.message, e.rest) AS message,
       if(r.star = '*', r.client, NULL) AS remote_addr,
       if(r.star = '*', r.request, NULL) AS request_line
FROM entries
WHERE logged_at IS NOT NULL
