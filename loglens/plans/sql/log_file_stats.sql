SELECT l.log_file, count(*) AS lines, max(r.rows) - count(*) AS copies, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE shipped_at IS NULL) AS unshipped,
       max(epoch(shipped_at) - epoch(ts)) AS max_delay_s
FROM log_lines l JOIN (SELECT log_file, count(*) AS rows FROM crawl_log GROUP BY log_file) r USING (log_file)
GROUP BY l.log_file
