SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, regexp_extract(api_repo, '[^/]*$') AS name,
       count(*) AS failures
FROM request_rows
WHERE outcome = 'failure' AND ts IS NOT NULL AND api_repo IS NOT NULL
  AND regexp_extract(api_repo, '[^/]*$') IN (SELECT name FROM watchlist_rows WHERE name IS NOT NULL)
GROUP BY 1, 2
