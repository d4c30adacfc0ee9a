, ev AS (
    SELECT regexp_extract(message, '^(Success|Error) processing event\. Type: ((?:[^,]|,[^ ])*), ID: ([0-9]+), Time: ([0-9]+) ms$', ['res', 'typ', 'id', 'ms']) AS m
    FROM log_lines
    WHERE stage = 'data_retrieval'
      AND regexp_full_match(message, '(Success|Error) processing event\. Type: ((?:[^,]|,[^ ])*), ID: ([0-9]+), Time: ([0-9]+) ms')
)
SELECT m.typ AS event_type, count(*) FILTER (WHERE m.res = 'Success') AS successes,
       count(*) FILTER (WHERE m.res = 'Error') AS errors, count(DISTINCT m.id) AS distinct_events,
       avg(CAST(m.ms AS BIGINT)) AS mean_time_ms
FROM ev GROUP BY m.typ
