SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, level, count(*) AS n
FROM log_lines WHERE ts IS NOT NULL GROUP BY 1, 2
