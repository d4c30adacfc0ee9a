SELECT client_id, ts AS last_ts, level, stage, log_file, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY ts DESC, log_file DESC, line_no DESC) AS r
    FROM log_lines WHERE client_id IS NOT NULL AND ts IS NOT NULL
) WHERE r = 1
