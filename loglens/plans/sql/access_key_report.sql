SELECT access_key, count(*) AS failures, count(DISTINCT client_id) AS distinct_clients,
       count(DISTINCT ip) AS distinct_ips, min(ts) AS first_failure, max(ts) AS last_failure,
       count(*) FILTER (WHERE remaining = 0) AS zero_remaining
FROM request_rows WHERE outcome = 'failure' AND access_key IS NOT NULL
GROUP BY access_key
