-- uses: client_requests
SELECT remote_addr, log_day,
       count(*) AS requests,
       count(DISTINCT path) FILTER (status = 404) AS missing_paths,
       count(*) FILTER (
           regexp_matches(lower(request_url), '\.\./|\.\.%2f|<script|''%20or|%27--')
       ) AS injection_requests,
       min(time_local) AS first_seen,
       max(time_local) AS last_seen
FROM client_requests
GROUP BY remote_addr, log_day
HAVING missing_paths >= 5 OR injection_requests >= 1
