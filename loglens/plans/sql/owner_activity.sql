SELECT split_part(repo, '/', 1) AS owner, count(DISTINCT repo) AS repos,
       count(*) FILTER (WHERE is_req) AS request_lines, count(*) FILTER (WHERE NOT is_req) AS mention_lines
FROM (SELECT coalesce(api_repo, repo_mention) AS repo, api_repo IS NOT NULL AS is_req FROM log_lines
      WHERE coalesce(api_repo, repo_mention) IS NOT NULL)
GROUP BY 1
