SELECT client_id, count(*) AS pauses,
       sum(CAST(regexp_extract(message, '^(?:Sleeping for|Rate limit close, pausing) ([0-9]+) seconds$', 1) AS BIGINT)) AS total_seconds
FROM log_lines
WHERE stage = 'api_client' AND regexp_full_match(message, '(?:Sleeping for|Rate limit close, pausing) ([0-9]+) seconds')
GROUP BY client_id
