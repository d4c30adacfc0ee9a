, c AS (
    SELECT CAST(floor(epoch(ts) / 3600) % 24 AS INTEGER) AS hour, stage FROM log_lines WHERE ts IS NOT NULL
)
SELECT h.hour,
    count(*) FILTER (WHERE c.stage = 'event_processing') AS event_processing,
    count(*) FILTER (WHERE c.stage = 'data_retrieval') AS data_retrieval,
    count(*) FILTER (WHERE c.stage = 'api_client') AS api_client,
    count(*) FILTER (WHERE c.stage = 'retriever') AS retriever,
    count(*) FILTER (WHERE c.stage = 'crawler') AS crawler
FROM (SELECT CAST(unnest(range(24)) AS INTEGER) AS hour) h LEFT JOIN c USING (hour)
GROUP BY h.hour
