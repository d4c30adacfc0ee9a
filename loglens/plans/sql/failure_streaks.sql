, ordered AS (
    SELECT client_id, ts, outcome,
        row_number() OVER (PARTITION BY client_id ORDER BY ts, log_file, line_no) AS pos,
        sum(CASE WHEN outcome <> 'failure' THEN 1 ELSE 0 END)
            OVER (PARTITION BY client_id ORDER BY ts, log_file, line_no ROWS UNBOUNDED PRECEDING) AS grp
    FROM request_rows WHERE ts IS NOT NULL
), runs AS (
    SELECT client_id, grp, count(*) AS len, arg_min(ts, pos) AS start_ts, min(pos) AS start_pos
    FROM ordered WHERE outcome = 'failure' GROUP BY client_id, grp
), best AS (
    SELECT client_id, len, start_ts,
        row_number() OVER (PARTITION BY client_id ORDER BY len DESC, start_pos) AS r
    FROM runs
)
SELECT c.client_id, coalesce(b.len, 0) AS longest_streak, b.start_ts AS streak_start
FROM (SELECT DISTINCT client_id FROM request_rows WHERE ts IS NOT NULL) c
LEFT JOIN best b ON b.client_id = c.client_id AND b.r = 1
