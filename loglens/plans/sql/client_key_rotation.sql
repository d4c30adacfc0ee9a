, k AS (
    SELECT client_id, access_key,
        lag(access_key) OVER (PARTITION BY client_id ORDER BY ts, log_file, line_no) AS prev
    FROM request_rows WHERE outcome = 'failure' AND access_key IS NOT NULL AND ts IS NOT NULL
)
SELECT client_id, count(*) AS failures, count(DISTINCT access_key) AS distinct_keys,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> access_key) AS key_switches
FROM k GROUP BY client_id
