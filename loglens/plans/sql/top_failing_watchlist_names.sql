, joined AS (
    SELECT string_split(regexp_replace(msg_cut, '/+$', ''), '/')[6] AS join_name
    FROM (SELECT split_part(msg, ',', 1) AS msg_cut FROM log_lines WHERE n_fields >= 5)
    WHERE contains(msg_cut, 'https') AND starts_with(msg_cut, 'Failed')
)
SELECT w.name, count(*) AS n FROM joined j JOIN watchlist_rows w ON j.join_name = w.name
GROUP BY w.name ORDER BY n DESC, w.name LIMIT 3
