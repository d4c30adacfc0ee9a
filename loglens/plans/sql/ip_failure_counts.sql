SELECT ip, count(*) AS failures, count(DISTINCT access_key) AS distinct_keys, count(DISTINCT client_id) AS distinct_clients
FROM request_rows WHERE outcome = 'failure' GROUP BY ip
