WITH timed AS (
    SELECT *, floor(epoch(time_local) / 300)::BIGINT AS slot, status BETWEEN 500 AND 599 AS failed
    FROM access_logs
    WHERE time_local IS NOT NULL
), bad AS (
    SELECT slot, slot - row_number() OVER (ORDER BY slot) AS episode
    FROM timed
    GROUP BY slot
    HAVING count(*) FILTER (failed) >= 3 AND 5 * count(*) FILTER (failed) >= count(*)
)
SELECT to_timestamp(min(slot) * 300) AS started_at,
       to_timestamp(max(slot) * 300 + 300) AS ended_at,
       count(*) AS requests,
       count(*) FILTER (failed) AS server_errors,
       count(DISTINCT remote_addr) FILTER (failed) AS clients_hit
FROM timed JOIN bad USING (slot)
GROUP BY episode
