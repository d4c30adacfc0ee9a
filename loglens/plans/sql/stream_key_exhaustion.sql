SELECT access_key, ts AS first_zero_ts, client_id, log_file, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY access_key ORDER BY ts, log_file, line_no) AS r
    FROM request_rows
    WHERE outcome = 'failure' AND access_key IS NOT NULL AND remaining = 0 AND ts IS NOT NULL
) WHERE r = 1
