SELECT access_key, count(*) AS n FROM log_lines
WHERE n_fields >= 8 AND contains(msg, 'Failed') AND contains(f[8], 'Access:') AND access_key IS NOT NULL
GROUP BY access_key ORDER BY n DESC, access_key LIMIT 1
