SELECT url_slug, count(*) AS n FROM (
    SELECT CASE WHEN len(p) >= 6 THEN p[5] || '/' || split_part(p[6], '?', 1) END AS url_slug
    FROM (SELECT string_split(regexp_replace(msg, '/+$', ''), '/') AS p FROM log_lines WHERE n_fields >= 8)
) GROUP BY url_slug ORDER BY n DESC, url_slug NULLS LAST LIMIT 1
