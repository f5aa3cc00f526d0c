-- uses: client_requests
WITH failed AS (
    SELECT remote_addr, http_method, request_url, time_local AS failed_at, count(*) AS failures
    FROM client_requests
    WHERE status BETWEEN 500 AND 599 AND http_method IS NOT NULL AND request_url IS NOT NULL
    GROUP BY ALL
), recovered AS (
    SELECT *, (
        SELECT min(time_local)
        FROM client_requests AS later
        WHERE later.remote_addr = failed.remote_addr
          AND later.http_method = failed.http_method
          AND later.request_url = failed.request_url
          AND later.status BETWEEN 200 AND 399
          AND later.seconds - epoch(failed_at) BETWEEN 0 AND 300
    ) AS recovered_at
    FROM failed
)
SELECT *, floor(epoch(recovered_at) - epoch(failed_at))::BIGINT AS wait_seconds FROM recovered
