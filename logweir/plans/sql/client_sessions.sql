-- uses: client_requests
WITH gaps AS (
    SELECT *, seconds - lag(seconds) OVER (PARTITION BY remote_addr, http_user_agent ORDER BY seconds) AS gap
    FROM client_requests
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY remote_addr, http_user_agent ORDER BY seconds) AS visit
    FROM gaps
)
SELECT remote_addr, http_user_agent,
       min(time_local) AS started_at,
       max(time_local) AS ended_at,
       count(*) AS requests,
       coalesce(sum(body_bytes_sent), 0)::BIGINT AS bytes_sent,
       first(request_url ORDER BY seconds, request_url NULLS LAST) AS entry_url,
       first(request_url ORDER BY seconds DESC, request_url DESC NULLS LAST) AS exit_url
FROM numbered
GROUP BY remote_addr, http_user_agent, visit
