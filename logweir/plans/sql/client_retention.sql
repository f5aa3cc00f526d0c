-- uses: client_requests
WITH members AS (
    SELECT remote_addr, min(log_day) AS cohort_day, count(*) OVER (PARTITION BY min(log_day)) AS cohort_size
    FROM client_requests
    GROUP BY remote_addr
)
SELECT cohort_day,
       (log_day - cohort_day)::INT AS days_later,
       count(DISTINCT remote_addr) AS active_clients,
       cohort_size,
       active_clients / cohort_size AS retention
FROM client_requests JOIN members USING (remote_addr)
GROUP BY cohort_day, log_day, cohort_size
