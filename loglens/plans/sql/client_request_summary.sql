SELECT client_id, count(*) AS requests,
       count(*) FILTER (WHERE outcome = 'success') AS successes,
       count(*) FILTER (WHERE outcome = 'failure') AS failures,
       (count(*) FILTER (WHERE outcome = 'failure')) / count(*) AS failure_rate,
       avg(latency_ms) FILTER (WHERE outcome = 'success') AS mean_latency_ms,
       count(DISTINCT api_repo) AS distinct_repos
FROM request_rows GROUP BY client_id
