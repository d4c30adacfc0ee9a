, pieces AS (
    SELECT log_file, line_no, stage, ts, unnest(string_split(message, ', ')) AS piece
    FROM (SELECT DISTINCT log_file, line_no, stage, ts, message FROM log_lines WHERE message IS NOT NULL)
), found AS (
    SELECT *, trim(regexp_extract(split_part(piece, ': ', 1), '[A-Za-z ]*$'), ' ') AS field,
        substr(piece, strpos(piece, ': ') + 2) AS value
    FROM pieces WHERE contains(piece, ': ')
), typed AS (
    SELECT *, CASE WHEN value = '' THEN 0 WHEN regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL THEN 1
        WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN 2 ELSE 3 END AS width
    FROM found WHERE field <> ''
)
SELECT stage, field, ['bigint', 'double', 'string'][max(width)] AS type, count(DISTINCT (log_file, line_no)) AS n,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM typed GROUP BY stage, field
