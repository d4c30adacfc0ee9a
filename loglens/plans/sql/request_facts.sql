SELECT log_file, line_no, ts, client_id, outcome, url, api_repo, status_code, status_text, access_key, ip,
       remaining, latency_ms
FROM request_rows
