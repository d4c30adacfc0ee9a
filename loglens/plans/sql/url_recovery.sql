, ff AS (
    SELECT url, min(ts) AS first_failure FROM request_rows
    WHERE outcome = 'failure' AND url IS NOT NULL AND ts IS NOT NULL GROUP BY url
)
SELECT ff.url, ff.first_failure, min(r.ts) AS first_recovery,
       CAST(floor(epoch(min(r.ts)) - epoch(ff.first_failure)) AS BIGINT) AS seconds_to_recover
FROM ff JOIN request_rows r ON r.url = ff.url AND r.outcome = 'success' AND r.ts > ff.first_failure
GROUP BY ff.url, ff.first_failure
