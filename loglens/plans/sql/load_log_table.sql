SELECT log_file, line_no, raw, n_fields, level, ts_text, client_id, stage, msg, ts, access_key, api_repo, repo_mention
FROM log_lines
