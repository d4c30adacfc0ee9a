, counted AS (
    SELECT * FROM request_rows WHERE url IS NOT NULL AND shipped_at::TIMESTAMPTZ <= ts + INTERVAL 1 HOUR
)
SELECT f.log_file, f.line_no, f.url, f.client_id, f.status_code, f.ts AS failed_at, min(s.ts) AS recovered_at
FROM counted f LEFT JOIN counted s ON s.outcome = 'success' AND s.url = f.url AND s.ts > f.ts AND s.ts <= f.ts + INTERVAL 1 HOUR
WHERE f.outcome = 'failure'
GROUP BY ALL
