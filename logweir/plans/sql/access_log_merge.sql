-- uses: filter_valid_logs
WITH source AS (
    SELECT * EXCLUDE (file_path, line_no) FROM filter_valid_logs
), fates AS (
    SELECT time_local, 'existing' AS fate FROM access_logs
    UNION ALL
    SELECT time_local, 'inserted' FROM (FROM source EXCEPT ALL FROM access_logs)
    UNION ALL
    SELECT time_local, 'skipped' FROM (FROM source INTERSECT ALL FROM access_logs)
)
SELECT (time_local AT TIME ZONE 'UTC')::DATE AS log_day,
       count(*) FILTER (fate = 'existing') AS existing_rows,
       count(*) FILTER (fate = 'inserted') AS inserted_rows,
       count(*) FILTER (fate = 'skipped') AS skipped_rows,
       count(*) FILTER (fate <> 'skipped') AS total_rows
FROM fates
GROUP BY ALL
