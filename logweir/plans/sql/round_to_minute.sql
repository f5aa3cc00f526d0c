WITH stamped AS (
    SELECT *, to_timestamp(floor(epoch(time_local) / 60 + 0.5) * 60) AS minute_at FROM access_logs
)
SELECT minute_at,
       count(*) AS requests,
       count(*) FILTER (time_local < minute_at) AS rounded_up,
       coalesce(sum(body_bytes_sent), 0)::BIGINT AS bytes_sent
FROM stamped
GROUP BY ALL
