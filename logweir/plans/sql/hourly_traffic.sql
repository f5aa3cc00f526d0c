WITH timed AS (
    SELECT *, floor(epoch(time_local) / 3600)::BIGINT AS slot FROM access_logs WHERE time_local IS NOT NULL
)
SELECT to_timestamp(slot * 3600) AS hour_start,
       count(time_local) AS requests,
       count(DISTINCT remote_addr) AS client_count,
       coalesce(sum(body_bytes_sent), 0)::BIGINT AS bytes_sent,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       server_errors / nullif(requests, 0) AS error_rate,
       (sum(count(time_local)) OVER (ORDER BY slot ROWS 23 PRECEDING))::BIGINT AS requests_24h
FROM (SELECT unnest(generate_series(min(slot), max(slot))) AS slot FROM timed)
LEFT JOIN timed USING (slot)
GROUP BY slot
