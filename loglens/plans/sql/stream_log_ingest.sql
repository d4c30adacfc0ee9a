SELECT log_file, line_no, raw, level, client_id, stage, msg, ts, access_key, api_repo, repo_mention FROM log_lines
