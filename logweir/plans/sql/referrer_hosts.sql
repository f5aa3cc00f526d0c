-- uses: dated_requests
WITH referred AS (
    SELECT *, lower(regexp_extract(http_referer, '^[hH][tT][tT][pP][sS]?://([^/:?#]+)', 1)) AS referrer_host
    FROM dated_requests
    WHERE referrer_host NOT IN ('', 'www.site.example')
)
SELECT referrer_host,
       count(*) AS requests,
       count(DISTINCT remote_addr) AS client_count,
       first(path ORDER BY landings DESC, path) AS top_landing_path
FROM (SELECT *, count(path) OVER (PARTITION BY referrer_host, path) AS landings FROM referred)
GROUP BY ALL
