-- uses: filter_valid_logs
WITH days AS (
    SELECT (time_local AT TIME ZONE 'UTC')::DATE AS log_day,
           list_sort(list(floor(epoch(delivered_at) - epoch(time_local))::BIGINT)) AS lags
    FROM filter_valid_logs JOIN log_lines USING (file_path, line_no)
    GROUP BY ALL
)
SELECT log_day,
       len(lags) AS requests,
       lags[(len(lags) + 1) // 2] AS median_lag,
       lags[(len(lags) * 99 + 99) // 100] AS p99_lag,
       lags[-1] AS max_lag,
       len([late FOR late IN lags IF late > 86400]) AS over_one_day
FROM days
