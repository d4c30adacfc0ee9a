, pauses AS (
    SELECT DISTINCT log_file, line_no, client_id, ts, CAST(n AS BIGINT) AS seconds
    FROM (SELECT *, regexp_extract(message, '^(?:Sleeping for|Rate limit close, pausing) ([0-9]+) seconds$', 1) AS n FROM log_lines WHERE stage = 'api_client')
    WHERE length(n) BETWEEN 1 AND 9 AND ts IS NOT NULL
), requests AS (
    SELECT client_id, ts, ts - to_milliseconds(coalesce(latency_ms, 0)) AS started FROM request_rows WHERE ts IS NOT NULL
)
SELECT p.log_file, p.line_no, p.client_id, p.ts AS pause_start, p.seconds, count(r.ts) AS requests,
       count(r.ts) FILTER (WHERE r.client_id = p.client_id) AS own_requests
FROM pauses p LEFT JOIN requests r ON r.started < p.ts + to_seconds(p.seconds) AND r.ts > p.ts
GROUP BY ALL
