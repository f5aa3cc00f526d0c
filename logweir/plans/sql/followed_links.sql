-- uses: dated_requests
-- The requests that a page of the site led to.
SELECT *, split_part(substr(http_referer, length('https://www.site.example/')), '?', 1) AS from_path, path AS to_path
FROM dated_requests
WHERE starts_with(http_referer, 'https://www.site.example/') AND path IS NOT NULL
