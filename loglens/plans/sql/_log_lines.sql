-- One parsed row per log line of crawl_log (redelivered copies collapse).
log_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
             THEN try_cast(ts_text AS TIMESTAMPTZ) END AS ts,
        nullif(regexp_extract(f[8], 'Access: ([^,]*)', 1), '') AS access_key,
        CASE WHEN stage = 'api_client'
             THEN nullif(regexp_extract(msg, 'URL: https?://[^/]+/repos/([^/?\s]+/[^/?,\s]+)', 1), '') END AS api_repo,
        CASE WHEN stage = 'crawler'
             THEN nullif(regexp_extract(msg, '^Repo (\S*/\S*) exists', 1), '') END AS repo_mention
    FROM (
        SELECT *, len(f) AS n_fields, f[1] AS level, f[2] AS ts_text, f[3] AS client_id, f[4] AS stage, f[5] AS msg,
            CASE WHEN strpos(raw, '.rb: ') > 0 THEN substr(raw, strpos(raw, '.rb: ') + 5) END AS message
        FROM (
            SELECT *, string_split(regexp_replace(raw, ' -- |\.rb: |, fetcher-', ', ', 'g'), ', ') AS f
            FROM (SELECT DISTINCT log_file, line_no, shipped_at, regexp_replace(line, '\r$', '') AS raw FROM crawl_log)
        )
    )
)
