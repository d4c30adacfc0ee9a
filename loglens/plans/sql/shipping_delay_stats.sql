SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE shipped_at IS NULL) AS unshipped,
       count(*) FILTER (WHERE epoch(shipped_at) - epoch(ts) > 3600) AS late,
       max(epoch(shipped_at) - epoch(ts)) AS max_delay_s,
       avg(epoch(shipped_at) - epoch(ts)) AS mean_delay_s
FROM log_lines WHERE ts IS NOT NULL GROUP BY 1
