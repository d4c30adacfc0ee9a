, m AS (
    SELECT repo_mention AS repo, min(ts) AS first_mention FROM log_lines
    WHERE repo_mention IS NOT NULL AND ts IS NOT NULL GROUP BY 1
), s AS (
    SELECT m.repo, min(r.ts) AS first_success FROM m JOIN request_rows r
        ON r.api_repo = m.repo AND r.outcome = 'success' AND r.ts IS NOT NULL AND r.ts >= m.first_mention
    GROUP BY m.repo
)
SELECT m.repo, m.first_mention, s.first_success, epoch(s.first_success) - epoch(m.first_mention) AS lag_s
FROM m LEFT JOIN s USING (repo)
