, marked AS (
    SELECT *, starts_with(raw, chr(9)) AS is_trace,
        max(CASE WHEN NOT starts_with(raw, chr(9)) THEN line_no END) OVER (PARTITION BY log_file ORDER BY line_no) AS record_line_no
    FROM (SELECT DISTINCT ON (log_file, line_no) * FROM log_lines)
), traces AS (
    SELECT log_file, record_line_no, min(line_no) AS line_no, count(*) AS frames,
        string_agg(raw, chr(10) ORDER BY line_no) AS trace
    FROM marked WHERE is_trace GROUP BY log_file, record_line_no
)
SELECT t.log_file, t.line_no, t.frames, t.trace, t.record_line_no, r.level, r.client_id, r.stage, r.ts, r.msg
FROM traces t LEFT JOIN marked r ON r.log_file = t.log_file AND r.line_no = t.record_line_no
