SELECT api_repo, count(*) AS n FROM log_lines
WHERE n_fields >= 5 AND stage = 'api_client' AND contains(msg, 'Failed') AND api_repo IS NOT NULL
  AND regexp_extract(api_repo, '[^/]*$') IN (SELECT name FROM watchlist_rows WHERE name IS NOT NULL)
GROUP BY api_repo ORDER BY n DESC, api_repo LIMIT 3
