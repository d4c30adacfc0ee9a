SELECT DISTINCT regexp_replace(substr(url, strpos(url, '/repos/') + 7), '/+$', '') AS repo
FROM watchlist_rows
WHERE strpos(url, '/repos/') > 0
  AND regexp_replace(substr(url, strpos(url, '/repos/') + 7), '/+$', '') NOT IN (
      SELECT coalesce(api_repo, repo_mention) FROM log_lines WHERE coalesce(api_repo, repo_mention) IS NOT NULL)
