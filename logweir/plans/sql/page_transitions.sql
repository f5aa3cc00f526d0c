-- uses: client_requests
WITH steps AS (
    SELECT path AS from_path, lead(path) OVER visit AS to_path, lead(seconds) OVER visit - seconds AS gap
    FROM client_requests
    WHERE status = 200 AND NOT starts_with(path, '/static/')
    WINDOW visit AS (PARTITION BY remote_addr, http_user_agent ORDER BY seconds, path)
)
SELECT from_path, to_path,
       count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS probability
FROM steps
WHERE from_path <> to_path AND gap <= 1800
GROUP BY from_path, to_path
