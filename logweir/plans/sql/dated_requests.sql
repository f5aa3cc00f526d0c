-- Every request with its UTC day, its time in seconds and its path.
SELECT *,
       (time_local AT TIME ZONE 'UTC')::DATE AS log_day,
       epoch(time_local) AS seconds,
       string_split(request_url, '?')[1] AS path,
       regexp_full_match(remote_addr || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]\d|\d)\.){4}') AS is_ipv4
FROM access_logs
