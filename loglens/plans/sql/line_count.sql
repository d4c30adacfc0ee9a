SELECT count(*) AS n FROM log_lines
