, kinds AS (
    SELECT *,
        CASE WHEN url IS NULL THEN 'other'
             WHEN s[1] = 'repos' AND len(s) = 3 THEN 'repo'
             WHEN s[1] = 'repos' AND len(s) >= 4 THEN s[4]
             WHEN s[1] = 'users' AND len(s) = 2 THEN 'user'
             WHEN s[1] = 'users' AND len(s) >= 3 THEN 'user_' || s[3]
             WHEN s[1] = 'orgs' AND len(s) = 2 THEN 'org'
             WHEN s[1] = 'orgs' AND len(s) >= 3 THEN 'org_' || s[3]
             ELSE 'other' END AS kind
    FROM (
        SELECT *, list_filter(string_split(regexp_replace(split_part(regexp_replace(url, '^[^/]*//[^/]*', ''), '?', 1), '/+$', ''), '/'), lambda x: x <> '') AS s
        FROM request_rows
    )
)
SELECT kind, count(*) AS requests, count(*) FILTER (WHERE outcome = 'failure') AS failures,
       CAST(quantile_disc(latency_ms, 0.5) FILTER (WHERE outcome = 'success') AS INTEGER) AS median_latency_ms
FROM kinds GROUP BY kind
