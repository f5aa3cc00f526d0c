SELECT *, (time_local AT TIME ZONE 'UTC')::DATE AS log_day, count(*) AS copies FROM access_logs GROUP BY ALL
