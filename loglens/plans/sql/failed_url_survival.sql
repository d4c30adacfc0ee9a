, r AS (
    SELECT url, ts, outcome, status_code FROM request_rows WHERE url IS NOT NULL AND ts IS NOT NULL
), first_failure AS (
    SELECT url, ts AS failed_at, max(status_code) AS status_code FROM r
    WHERE outcome = 'failure' AND ts = (SELECT min(ts) FROM r x WHERE x.url = r.url AND x.outcome = 'failure') GROUP BY url, ts
), urls AS (
    SELECT f.url, f.status_code, min(s.ts) IS NOT NULL AS ok,
        epoch_us(coalesce(min(s.ts), (SELECT max(ts) FROM r))) - epoch_us(f.failed_at) AS us
    FROM first_failure f LEFT JOIN r s ON s.url = f.url AND s.outcome = 'success' AND s.ts > f.failed_at
    GROUP BY f.url, f.status_code, f.failed_at
), timed AS (
    SELECT status_code, ok, CAST(CASE WHEN ok THEN ceil(us / 3600000000) ELSE floor(us / 3600000000) END AS BIGINT) AS hours FROM urls
), steps AS (
    SELECT status_code, 0 AS hours FROM timed UNION SELECT status_code, hours FROM timed WHERE ok
), counted AS (
    SELECT s.status_code, s.hours, count(*) FILTER (WHERE t.hours >= s.hours) AS at_risk,
        count(*) FILTER (WHERE t.ok AND t.hours = s.hours) AS recovered
    FROM steps s JOIN timed t ON t.status_code IS NOT DISTINCT FROM s.status_code GROUP BY s.status_code, s.hours
)
SELECT *, product(1 - recovered / at_risk) OVER (PARTITION BY status_code ORDER BY hours) AS still_missing FROM counted
