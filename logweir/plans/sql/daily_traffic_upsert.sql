-- uses: filter_valid_logs
SELECT (time_local AT TIME ZONE 'UTC')::DATE AS log_day, status,
       count(*) AS requests,
       coalesce(sum(body_bytes_sent), 0)::BIGINT AS bytes_sent,
       max(time_local) AS last_seen,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT *, false AS is_new FROM access_logs UNION ALL BY NAME SELECT *, true AS is_new FROM filter_valid_logs)
GROUP BY ALL
