WITH increments AS (
    SELECT floor(epoch(time_local) / 300)::BIGINT + 1 AS tick, upper(http_method) AS verb,
           sum(body_bytes_sent) AS bytes, max(body_bytes_sent) AS largest, count(body_bytes_sent) AS sized
    FROM access_logs
    WHERE time_local IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT verb, unnest(generate_series(min(tick), (SELECT max(tick) FROM increments))) AS tick
    FROM increments
    GROUP BY verb
)
SELECT to_timestamp(grid.tick * 300) AS snapshot_at,
       grid.verb AS http_method,
       (sum(bytes) OVER (PARTITION BY grid.verb ORDER BY grid.tick))::BIGINT AS sum_bytes,
       max(largest) OVER (ORDER BY grid.tick) AS max_bytes,
       (sum(sized) OVER (ORDER BY grid.tick))::BIGINT AS count_all
FROM grid LEFT JOIN increments ON grid.tick = increments.tick AND grid.verb IS NOT DISTINCT FROM increments.verb
