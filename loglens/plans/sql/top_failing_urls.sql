SELECT url, count(*) AS failures, count(DISTINCT client_id) AS distinct_clients
FROM request_rows WHERE outcome = 'failure' AND url IS NOT NULL
GROUP BY url ORDER BY failures DESC, url LIMIT 10
