SELECT hour, count(*) AS n FROM (
    SELECT nullif(regexp_extract(ts_text, '^[^T]*T([^:T]*)', 1), '') AS hour FROM log_lines WHERE n_fields >= 3
) WHERE hour IS NOT NULL
GROUP BY hour ORDER BY n DESC, hour LIMIT 3
