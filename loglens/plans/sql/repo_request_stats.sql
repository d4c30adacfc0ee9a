SELECT api_repo, count(*) AS requests, count(*) FILTER (WHERE outcome = 'failure') AS failures,
       count(DISTINCT client_id) AS distinct_clients, min(ts) AS first_seen, max(ts) AS last_seen
FROM request_rows WHERE api_repo IS NOT NULL GROUP BY api_repo
