, names AS (SELECT DISTINCT name FROM watchlist_rows WHERE name IS NOT NULL),
mention AS (
    SELECT repo_mention AS key, count(*) AS n FROM log_lines WHERE repo_mention IS NOT NULL GROUP BY 1
), failing AS (
    SELECT api_repo AS key, count(*) AS n FROM log_lines
    WHERE n_fields >= 5 AND stage = 'api_client' AND contains(msg, 'Failed') AND api_repo IS NOT NULL
      AND regexp_extract(api_repo, '[^/]*$') IN (SELECT name FROM names)
    GROUP BY 1
)
SELECT 'distinct_repo_count' AS report, 1 AS rank, CAST(NULL AS VARCHAR) AS key, count(DISTINCT api_repo) AS n FROM log_lines
UNION ALL SELECT 'top_active_repos', CAST(rank AS INTEGER), key, n FROM (
    SELECT key, n, row_number() OVER (ORDER BY n DESC, key) AS rank FROM mention) WHERE rank <= 1
UNION ALL SELECT 'watchlist_record_count', 1, NULL, count(*) FROM log_lines
    WHERE coalesce(api_repo, repo_mention) IS NOT NULL
      AND regexp_extract(coalesce(api_repo, repo_mention), '[^/]*$') IN (SELECT name FROM names)
UNION ALL SELECT 'top_failing_watchlist_repos', CAST(rank AS INTEGER), key, n FROM (
    SELECT key, n, row_number() OVER (ORDER BY n DESC, key) AS rank FROM failing) WHERE rank <= 3
