, c AS (
    SELECT CAST(floor(epoch(ts) / 3600) AS BIGINT) AS bucket, count(*) AS n FROM log_lines WHERE ts IS NOT NULL GROUP BY 1
), grid AS (
    SELECT unnest(range(min(bucket), max(bucket) + 1)) AS bucket FROM c
), f AS (
    SELECT g.bucket, coalesce(c.n, 0) AS n, g.bucket % 24 AS hod FROM grid g LEFT JOIN c USING (bucket)
), s AS (
    SELECT *, avg(n) OVER (PARTITION BY hod) AS mean, stddev_pop(n) OVER (PARTITION BY hod) AS std FROM f
)
SELECT to_timestamp(bucket * 3600) AS hour_start, n, mean, std, (n - mean) / std AS z
FROM s WHERE std > 0 AND abs(n - mean) > 3 * std
