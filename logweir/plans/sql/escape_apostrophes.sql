SELECT * REPLACE (
    replace(http_method, '''', '\''') AS http_method,
    replace(request_url, '''', '\''') AS request_url,
    replace(http_protocol, '''', '\''') AS http_protocol,
    replace(http_user_agent, '''', '\''') AS http_user_agent
)
FROM access_logs
