-- uses: dated_requests
SELECT grouping(log_day, http_method, status)::INT AS rolled_up, log_day, http_method, status,
       count(*) AS requests,
       count(DISTINCT remote_addr) AS client_count,
       coalesce(sum(body_bytes_sent), 0)::BIGINT AS bytes_sent
FROM (SELECT * REPLACE (upper(http_method) AS http_method) FROM dated_requests)
GROUP BY CUBE (log_day, http_method, status)
HAVING count(*) > 0
