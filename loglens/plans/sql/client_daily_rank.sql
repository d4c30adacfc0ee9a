SELECT day, client_id, n, CAST(rank() OVER (PARTITION BY day ORDER BY n DESC) AS INTEGER) AS rank FROM (
    SELECT CAST(timezone('UTC', ts) AS DATE) AS day, client_id, count(*) AS n
    FROM request_rows WHERE ts IS NOT NULL GROUP BY 1, 2
)
