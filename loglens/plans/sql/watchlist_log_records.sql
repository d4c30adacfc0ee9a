SELECT log_file, line_no, coalesce(api_repo, repo_mention) AS repo, client_id, ts FROM log_lines
WHERE coalesce(api_repo, repo_mention) IS NOT NULL
  AND regexp_extract(coalesce(api_repo, repo_mention), '[^/]*$') IN (SELECT name FROM watchlist_rows WHERE name IS NOT NULL)
