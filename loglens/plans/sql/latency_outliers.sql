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
        FROM request_rows WHERE outcome = 'success' AND latency_ms IS NOT NULL
    )
), med AS (
    SELECT kind, quantile_cont(latency_ms, 0.5) AS m FROM kinds GROUP BY kind
), dev AS (
    SELECT k.*, abs(k.latency_ms - med.m) AS d FROM kinds k JOIN med USING (kind)
), mad AS (
    SELECT kind, quantile_cont(d, 0.5) AS mad FROM dev GROUP BY kind
)
SELECT log_file, line_no, kind, latency_ms, d / (1.4826 * mad) AS score
FROM dev JOIN mad USING (kind)
WHERE mad > 0 AND d / (1.4826 * mad) > 3.5
