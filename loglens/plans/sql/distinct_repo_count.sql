SELECT count(DISTINCT api_repo) AS n FROM log_lines
