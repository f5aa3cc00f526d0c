-- uses: client_requests
WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY remote_addr ORDER BY epoch_us(time_local) RANGE 59999999 PRECEDING) AS recent
    FROM client_requests
)
SELECT remote_addr,
       count(*) AS requests,
       max(recent) AS peak_load,
       first(time_local ORDER BY recent DESC, time_local) AS peak_at,
       count(*) FILTER (recent > 20) AS over_limit
FROM loads
GROUP BY ALL
