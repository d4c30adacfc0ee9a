, r AS (SELECT coalesce(api_repo, repo_mention) AS repo, * FROM log_lines WHERE coalesce(api_repo, repo_mention) IS NOT NULL),
last AS (
    SELECT repo, client_id AS last_client FROM (
        SELECT repo, client_id, row_number() OVER (PARTITION BY repo ORDER BY ts DESC, log_file DESC, line_no DESC) AS k
        FROM r WHERE ts IS NOT NULL) WHERE k = 1
)
SELECT repo, count(*) AS lines, min(ts) AS first_seen, max(ts) AS last_seen, any_value(last.last_client) AS last_client
FROM r LEFT JOIN last USING (repo) GROUP BY repo
