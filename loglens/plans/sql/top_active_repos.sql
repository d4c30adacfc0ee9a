SELECT repo_mention, count(*) AS n FROM log_lines WHERE repo_mention IS NOT NULL
GROUP BY repo_mention ORDER BY n DESC, repo_mention LIMIT 1
