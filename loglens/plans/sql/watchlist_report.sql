, names AS (
    SELECT w.name AS key, count(*) AS n
    FROM (SELECT string_split(regexp_replace(msg_cut, '/+$', ''), '/')[6] AS join_name
          FROM (SELECT split_part(msg, ',', 1) AS msg_cut FROM log_lines WHERE n_fields >= 5)
          WHERE contains(msg_cut, 'https') AND starts_with(msg_cut, 'Failed')) j
    JOIN watchlist_rows w ON j.join_name = w.name GROUP BY w.name
), matches AS (
    SELECT count(*) AS n
    FROM (SELECT string_split(regexp_replace(msg_cut, '/+$', ''), '/')[6] AS join_name
          FROM (SELECT split_part(msg, ',', 1) AS msg_cut FROM log_lines WHERE n_fields >= 5)
          WHERE (contains(msg_cut, 'https') AND contains(msg_cut, 'Successful')) OR contains(msg_cut, 'Failed')) j
    JOIN watchlist_rows w ON j.join_name = w.name
)
SELECT 'watchlist_count' AS report, 1 AS rank, CAST(NULL AS VARCHAR) AS key, count(*) AS n FROM watchlist_rows
UNION ALL SELECT 'watchlist_match_count', 1, NULL, n FROM matches
UNION ALL SELECT 'top_failing_watchlist_names', CAST(rank AS INTEGER), key, n FROM (
    SELECT key, n, row_number() OVER (ORDER BY n DESC, key) AS rank FROM names) WHERE rank <= 3
