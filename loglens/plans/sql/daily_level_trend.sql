, counts AS (
    SELECT CAST(timezone('UTC', ts) AS DATE) AS day, level, count(*) AS n
    FROM log_lines WHERE ts IS NOT NULL AND level IN ('DEBUG', 'INFO', 'WARN', 'ERROR') GROUP BY 1, 2
), grid AS (
    SELECT CAST(d AS DATE) AS day, lv.level
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS d FROM counts)
    CROSS JOIN (SELECT unnest(['DEBUG', 'INFO', 'WARN', 'ERROR']) AS level) lv
), full_grid AS (
    SELECT g.day, g.level, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN counts c USING (day, level)
)
SELECT day, level, n, lag(n) OVER (PARTITION BY level ORDER BY day) AS prev_n,
       n - lag(n) OVER (PARTITION BY level ORDER BY day) AS delta
FROM full_grid
