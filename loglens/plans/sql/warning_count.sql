SELECT count(*) AS n FROM log_lines WHERE contains(level, 'WARN')
