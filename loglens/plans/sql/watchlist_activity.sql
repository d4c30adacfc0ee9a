, watched AS (
    SELECT DISTINCT regexp_replace(substr(url, strpos(url, '/repos/') + 7), '/+$', '') AS repo
    FROM watchlist_rows WHERE strpos(url, '/repos/') > 0
), m AS (
    SELECT repo_mention AS repo, count(*) AS mentions, min(ts) AS mf, max(ts) AS ml
    FROM log_lines WHERE repo_mention IS NOT NULL GROUP BY 1
), r AS (
    SELECT api_repo AS repo, count(*) AS requests, count(*) FILTER (WHERE outcome = 'failure') AS failures,
           min(ts) AS rf, max(ts) AS rl
    FROM request_rows WHERE api_repo IS NOT NULL GROUP BY 1
)
SELECT w.repo, coalesce(m.mentions, 0) AS mentions, coalesce(r.requests, 0) AS requests,
       coalesce(r.failures, 0) AS failures, least(m.mf, r.rf) AS first_seen, greatest(m.ml, r.rl) AS last_seen
FROM watched w LEFT JOIN m USING (repo) LEFT JOIN r USING (repo)
