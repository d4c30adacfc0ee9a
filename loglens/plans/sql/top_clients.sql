SELECT client_id, count(*) AS n FROM log_lines
WHERE n_fields >= 5 AND stage = 'api_client'
GROUP BY client_id ORDER BY n DESC, client_id LIMIT 3
