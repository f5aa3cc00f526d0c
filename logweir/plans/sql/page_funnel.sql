-- uses: client_requests
WITH views AS (
    SELECT dense_rank() OVER (ORDER BY remote_addr, http_user_agent) AS visitor, log_day, seconds, path
    FROM client_requests
    WHERE status = 200
)
SELECT a.log_day,
       count(DISTINCT a.visitor) AS entered,
       count(DISTINCT b.visitor) AS reached_second,
       count(DISTINCT c.visitor) AS completed
FROM (FROM views WHERE path = '/pricing') AS a
LEFT JOIN (FROM views WHERE path = '/signup') AS b
    ON b.visitor = a.visitor AND b.seconds > a.seconds AND b.seconds <= a.seconds + 3600
LEFT JOIN (FROM views WHERE path = '/welcome') AS c
    ON c.visitor = b.visitor AND c.seconds > b.seconds AND c.seconds <= a.seconds + 3600
GROUP BY ALL
