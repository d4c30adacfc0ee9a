-- One row per api_client request outcome line, parts read by their labels.
request_rows AS (
    SELECT log_file, line_no, ts, client_id, shipped_at,
        CASE WHEN starts_with(message, 'Successful request. URL: ') THEN 'success' ELSE 'failure' END AS outcome,
        CASE WHEN regexp_matches(message, 'URL: ') THEN regexp_extract(message, 'URL: (.*?)(?:, |$)', 1) END AS url,
        api_repo,
        try_cast(nullif(regexp_extract(message, 'Status code: (-?[0-9]+)', 1), '') AS INTEGER) AS status_code,
        CASE WHEN regexp_matches(message, 'Status: ') THEN regexp_extract(message, 'Status: (.*?)(?:, Access: |$)', 1) END AS status_text,
        nullif(regexp_extract(message, 'Access: ([^,]*)', 1), '') AS access_key,
        CASE WHEN regexp_matches(message, 'IP: ') THEN regexp_extract(message, 'IP: ([^,]*)', 1) END AS ip,
        try_cast(nullif(regexp_extract(message, 'Remaining: (-?[0-9]+)', 1), '') AS INTEGER) AS remaining,
        try_cast(nullif(regexp_extract(message, 'Total: (-?[0-9]+)', 1), '') AS INTEGER) AS latency_ms
    FROM log_lines
    WHERE stage = 'api_client'
      AND (starts_with(message, 'Successful request. URL: ') OR starts_with(message, 'Failed request. URL: '))
)
