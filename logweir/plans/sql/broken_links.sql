-- uses: dated_requests, followed_links
SELECT from_path, to_path,
       count(*) AS requests,
       count(DISTINCT remote_addr) AS client_count,
       min(time_local) AS first_seen,
       max(time_local) AS last_seen,
       EXISTS (
           FROM dated_requests AS other WHERE other.path = to_path AND other.status BETWEEN 200 AND 299
       ) AS ever_served
FROM followed_links
WHERE status = 404
GROUP BY from_path, to_path
