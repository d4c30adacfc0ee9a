SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start,
       to_timestamp(floor(epoch(ts) / 300) * 300 + 300) AS window_end, client_id, count(*) AS failures
FROM request_rows
WHERE outcome = 'failure' AND ts IS NOT NULL AND shipped_at IS NOT NULL AND epoch(shipped_at) - epoch(ts) <= 3600
GROUP BY 1, 2, 3 HAVING count(*) >= 5
