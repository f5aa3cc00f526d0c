WITH agents AS (
    SELECT *, regexp_extract(trim(http_user_agent, ' '''), '^([^/ ]*)(?:/(\d+))?', ['word', 'digits']) AS head
    FROM access_logs
)
SELECT if(head.word IN ('', '-'), NULL, lower(head.word)) AS product,
       if(head.word IN ('', '-'), NULL, nullif(head.digits, '')) AS major_version,
       coalesce(regexp_matches(lower(http_user_agent), 'bot|crawler|spider'), false) AS declared_bot,
       count(*) AS requests,
       count(DISTINCT remote_addr) AS client_count,
       coalesce(sum(body_bytes_sent), 0)::BIGINT AS bytes_sent
FROM agents
GROUP BY ALL
