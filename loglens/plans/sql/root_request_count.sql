SELECT count(*) AS n FROM log_lines
WHERE n_fields >= 5 AND contains(stage, 'api_client')
  AND len(string_split(regexp_replace(msg, '/+$', ''), '/')) = 6
