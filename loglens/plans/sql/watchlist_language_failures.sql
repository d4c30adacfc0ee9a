, f AS (
    SELECT api_repo AS repo, count(*) AS f FROM request_rows
    WHERE outcome = 'failure' AND api_repo IS NOT NULL GROUP BY 1
), c AS (
    SELECT language,
        CASE WHEN strpos(url, '/repos/') > 0 THEN regexp_replace(substr(url, strpos(url, '/repos/') + 7), '/+$', '') END AS repo
    FROM watchlist_current
)
SELECT language, count(*) AS repos, coalesce(sum(f.f), 0) AS failures FROM c LEFT JOIN f USING (repo) GROUP BY language
