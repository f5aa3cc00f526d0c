-- uses: unwrap_log_payload
-- Every access-log line parsed twice: as it is, and repaired into the strict form where leniency allows.
WITH repairs AS (
    SELECT *,
           regexp_replace(payload, '\r\n$', '') AS ended,
           regexp_matches(ended, '" [^ "]* [^ "]* "[^"]*" "[^"]*"\n?$') AS lacks_ratio,
           if(lacks_ratio, regexp_replace(ended, '"\n?$', '" ""'), ended) AS with_ratio,
           regexp_replace(with_ratio, '^([^ ]* - [^ ]*[^ -]) \[', '\1 - [') AS repaired
    FROM unwrap_log_payload
), matches AS (
    SELECT *,
           if(is_lenient, repaired, payload) AS text,
           regexp_extract(
               text,
               replace(
                   '^((TOKEN) - (TOKEN)[\s\v\x85\pZ]?- \[([^\]]*)\] "(TOKEN) (TOKEN) (TOKEN)" (TOKEN) (TOKEN) '
                       || '"([^"]*)" "([^"]*)" "([^"]*)")\n?$',
                   'TOKEN', '[^\s\v\x85\pZ]*'
               ),
               ['line', 'addr', 'account', 'clock', 'verb', 'url', 'protocol',
                'code', 'size', 'referer', 'agent', 'ratio']
           ) AS m
    FROM repairs, (VALUES (false), (true)) AS modes(is_lenient)
), clocks AS (
    SELECT *,
           regexp_extract(
               m.clock,
               '^([ \d]?\d/\w{3}/\d{4}:(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)[\s\v\x85\pZ]+'
                   || '(?:Z|([+-])(\d\d)((?:[0-5]\d){1,2}|(?::[0-5]\d){1,2}))$',
               ['wall', 'sign', 'hours', 'rest']
           ) AS c,
           rpad(c['hours'] || replace(c['rest'], ':', ''), 6, '0')::INT AS zone_digits,
           zone_digits // 10000 * 3600 + zone_digits // 100 % 100 * 60 + zone_digits % 100 AS shift
    FROM matches
)
SELECT is_lenient, file_path, line_no,
       if(m.line <> '', m.addr, NULL) AS remote_addr,
       if(m.line <> '', m.account, NULL) AS remote_user,
       CASE WHEN shift <= 18 * 3600
            THEN to_timestamp(epoch(try_strptime(c.wall, '%d/%b/%Y:%H:%M:%S')) - if(c.sign = '-', -shift, shift))
       END AS time_local,
       if(m.line <> '', m.verb, NULL) AS http_method,
       if(m.line <> '', m.url, NULL) AS request_url,
       if(m.line <> '', m.protocol, NULL) AS http_protocol,
       try_cast(regexp_extract(m.code, '^[+-]?\d+$') AS BIGINT) AS status,
       try_cast(regexp_extract(m.size, '^[+-]?\d+$') AS BIGINT) AS body_bytes_sent,
       if(m.line <> '', m.referer, NULL) AS http_referer,
       if(m.line <> '', m.agent, NULL) AS http_user_agent,
       if(m.line <> '' AND NOT (is_lenient AND lacks_ratio), m.ratio, NULL) AS gzip_ratio,
       CASE WHEN payload IS NULL THEN 'bad_envelope'
            WHEN remote_addr IS NULL THEN 'no_match'
            WHEN status IS NULL OR (body_bytes_sent IS NULL AND NOT (is_lenient AND m.size = '-')) THEN 'bad_integer'
            WHEN time_local IS NULL THEN 'bad_timestamp'
       END AS reason
FROM clocks
