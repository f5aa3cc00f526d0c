-- uses: dated_requests
SELECT log_day,
       (row_number() OVER (PARTITION BY log_day ORDER BY count(*) DESC, path))::INT AS path_rank,
       path AS request_path,
       count(*) AS requests,
       count(DISTINCT remote_addr) AS client_count,
       count(*) / sum(count(*)) OVER (PARTITION BY log_day) AS day_share
FROM dated_requests
WHERE log_day IS NOT NULL AND path IS NOT NULL
GROUP BY log_day, path
QUALIFY path_rank <= 10
