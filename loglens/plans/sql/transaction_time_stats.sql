SELECT client_id, count(*) AS commits, sum(ms) AS total_ms, max(ms) AS max_ms, sum(ms) / count(*) AS mean_ms FROM (
    SELECT client_id, CAST(regexp_extract(message, '^Transaction committed \(([0-9]+) ms\)$', 1) AS BIGINT) AS ms
    FROM log_lines WHERE stage = 'crawler' AND regexp_full_match(message, 'Transaction committed \(([0-9]+) ms\)')
) GROUP BY client_id
