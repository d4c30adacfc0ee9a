SELECT repo, count(*) AS failures, min(ts) AS first_ts, max(ts) AS last_ts FROM (
    SELECT regexp_extract(message, '^Failed to fetch \S*?/repos/([^/?\s]+/[^/?\s]+)', 1) AS repo, ts
    FROM log_lines WHERE stage = 'retriever' AND regexp_matches(message, '^Failed to fetch \S*?/repos/[^/?\s]+/[^/?\s]+')
) GROUP BY repo
