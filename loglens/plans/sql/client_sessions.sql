, g AS (
    SELECT client_id, ts,
        CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS new_s
    FROM log_lines WHERE ts IS NOT NULL AND client_id IS NOT NULL
    WINDOW w AS (PARTITION BY client_id ORDER BY ts)
), s AS (
    SELECT client_id, ts, sum(new_s) OVER (PARTITION BY client_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT client_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_lines FROM s GROUP BY client_id, sid
