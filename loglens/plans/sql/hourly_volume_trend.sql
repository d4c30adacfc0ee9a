, b AS (
    SELECT CAST(floor(epoch(ts) / 3600) AS BIGINT) AS bucket, client_id FROM log_lines WHERE ts IS NOT NULL
), span AS (
    SELECT min(bucket) AS b0, max(bucket) - min(bucket) + 1 AS nb FROM b
), grid AS (
    SELECT c.client_id, x FROM (SELECT DISTINCT client_id FROM log_lines WHERE client_id IS NOT NULL) c,
         (SELECT unnest(range(nb)) AS x FROM span)
), y AS (
    SELECT g.client_id, g.x, count(b.bucket) AS y
    FROM grid g CROSS JOIN span LEFT JOIN b ON b.client_id = g.client_id AND b.bucket = span.b0 + g.x
    GROUP BY g.client_id, g.x
)
SELECT client_id,
    CASE WHEN count(*) <= 1 THEN 0.0 ELSE regr_slope(y, x) END AS slope,
    CASE WHEN count(*) <= 1 THEN avg(y) ELSE regr_intercept(y, x) END AS intercept,
    avg(y) AS mean_per_hour
FROM y GROUP BY client_id
