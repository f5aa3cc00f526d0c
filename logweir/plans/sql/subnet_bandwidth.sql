-- uses: dated_requests
WITH networks AS (
    SELECT if(is_ipv4, regexp_replace(remote_addr, '\d+$', '0/24'), remote_addr) AS network,
           count(DISTINCT remote_addr) AS client_count,
           count(*) AS requests,
           coalesce(sum(body_bytes_sent), 0)::BIGINT AS bytes_sent
    FROM dated_requests
    WHERE remote_addr IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       row_number() OVER ranking AS network_rank,
       sum(bytes_sent) OVER ranking / nullif(sum(bytes_sent) OVER (), 0) AS cumulative_share
FROM networks
WINDOW ranking AS (ORDER BY bytes_sent DESC, network)
