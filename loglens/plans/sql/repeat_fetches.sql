, fetches AS (
    SELECT DISTINCT log_file, line_no, ts, client_id, url, latency_ms FROM request_rows
    WHERE outcome = 'success' AND url IS NOT NULL AND ts IS NOT NULL
), ordered AS (
    SELECT *,
        ts - lag(ts) OVER (PARTITION BY url ORDER BY ts, log_file, line_no) <= INTERVAL 24 HOURS AS is_repeat,
        ts - lag(ts) OVER (PARTITION BY url, client_id ORDER BY ts, log_file, line_no) <= INTERVAL 24 HOURS AS is_own
    FROM fetches
)
SELECT client_id, count(*) AS fetches, count(*) FILTER (WHERE is_repeat) AS repeats,
    count(*) FILTER (WHERE is_own) AS own_repeats,
    coalesce(sum(latency_ms) FILTER (WHERE is_repeat), 0) AS repeat_ms
FROM ordered GROUP BY client_id
