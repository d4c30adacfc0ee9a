SELECT CAST(floor(epoch(ts) / 3600) % 24 AS INTEGER) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE outcome = 'failure') AS failures,
       (count(*) FILTER (WHERE outcome = 'failure')) / count(*) AS failure_rate
FROM request_rows WHERE ts IS NOT NULL GROUP BY 1
