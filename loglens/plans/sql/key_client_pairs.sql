SELECT access_key, client_id, count(*) AS failures, min(ts) AS first_ts, max(ts) AS last_ts
FROM request_rows WHERE outcome = 'failure' AND access_key IS NOT NULL GROUP BY access_key, client_id
