, r AS (
    SELECT access_key, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, ts, log_file, line_no, remaining
    FROM request_rows
    WHERE outcome = 'failure' AND access_key IS NOT NULL AND ts IS NOT NULL AND remaining IS NOT NULL
), o AS (
    SELECT *,
        first_value(remaining) OVER (PARTITION BY access_key, hour_start ORDER BY ts, log_file, line_no
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_remaining,
        last_value(remaining) OVER (PARTITION BY access_key, hour_start ORDER BY ts, log_file, line_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_remaining
    FROM r
)
SELECT access_key, hour_start, count(*) AS failures, any_value(first_remaining) AS first_remaining,
       any_value(last_remaining) AS last_remaining, any_value(first_remaining) - any_value(last_remaining) AS quota_drop
FROM o GROUP BY access_key, hour_start
