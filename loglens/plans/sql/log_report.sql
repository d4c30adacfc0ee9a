, tc AS (SELECT client_id AS key, count(*) AS n FROM log_lines WHERE n_fields >= 5 AND stage = 'api_client' GROUP BY 1),
tfc AS (SELECT client_id AS key, count(*) AS n FROM log_lines
        WHERE n_fields >= 5 AND stage = 'api_client' AND contains(msg, 'Failed') GROUP BY 1),
th AS (SELECT hour AS key, count(*) AS n FROM (
          SELECT nullif(regexp_extract(ts_text, '^[^T]*T([^:T]*)', 1), '') AS hour FROM log_lines WHERE n_fields >= 3)
       WHERE hour IS NOT NULL GROUP BY 1),
tu AS (SELECT url_slug AS key, count(*) AS n FROM (
          SELECT CASE WHEN len(p) >= 6 THEN p[5] || '/' || split_part(p[6], '?', 1) END AS url_slug
          FROM (SELECT string_split(regexp_replace(msg, '/+$', ''), '/') AS p FROM log_lines WHERE n_fields >= 8))
       GROUP BY 1),
tk AS (SELECT access_key AS key, count(*) AS n FROM log_lines
       WHERE n_fields >= 8 AND contains(msg, 'Failed') AND contains(f[8], 'Access:') AND access_key IS NOT NULL GROUP BY 1),
ranked AS (
    SELECT 'top_clients' AS report, key, n, row_number() OVER (ORDER BY n DESC, key NULLS LAST) AS rank, 3 AS k FROM tc
    UNION ALL SELECT 'top_failing_clients', key, n, row_number() OVER (ORDER BY n DESC, key NULLS LAST), 3 FROM tfc
    UNION ALL SELECT 'top_hours', key, n, row_number() OVER (ORDER BY n DESC, key NULLS LAST), 3 FROM th
    UNION ALL SELECT 'top_url_repos', key, n, row_number() OVER (ORDER BY n DESC, key NULLS LAST), 1 FROM tu
    UNION ALL SELECT 'top_failing_keys', key, n, row_number() OVER (ORDER BY n DESC, key NULLS LAST), 1 FROM tk
)
SELECT 'line_count' AS report, 1 AS rank, CAST(NULL AS VARCHAR) AS key, count(*) AS n FROM log_lines
UNION ALL SELECT 'warning_count', 1, NULL, count(*) FROM log_lines WHERE contains(level, 'WARN')
UNION ALL SELECT 'root_request_count', 1, NULL, count(*) FROM log_lines
    WHERE n_fields >= 5 AND contains(stage, 'api_client') AND len(string_split(regexp_replace(msg, '/+$', ''), '/')) = 6
UNION ALL SELECT report, CAST(rank AS INTEGER), key, n FROM ranked WHERE rank <= k
