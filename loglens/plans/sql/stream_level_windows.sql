SELECT to_timestamp(floor(epoch(ts) / 600) * 600) AS window_start,
       to_timestamp(floor(epoch(ts) / 600) * 600 + 600) AS window_end, level, count(*) AS n
FROM log_lines
WHERE ts IS NOT NULL AND shipped_at IS NOT NULL AND epoch(shipped_at) - epoch(ts) <= 3600
GROUP BY 1, 2, 3
