-- uses: dated_requests
WITH responses AS (
    SELECT *, nullif(try_cast(regexp_extract(gzip_ratio, '^\d+(\.\d+)?$') AS DOUBLE), 0) AS ratio
    FROM dated_requests
    WHERE path IS NOT NULL AND body_bytes_sent IS NOT NULL
)
SELECT lower(regexp_extract(path, '\.([A-Za-z0-9]+)$', 1)) AS extension,
       count(*) AS requests,
       count(ratio) AS compressed_requests,
       coalesce(sum(body_bytes_sent) FILTER (ratio IS NULL), 0)::BIGINT AS plain_bytes,
       coalesce(sum(body_bytes_sent * (ratio - 1)), 0) AS saved_bytes
FROM responses
GROUP BY ALL
