SELECT client_id, rank, api_repo, n FROM (
    SELECT client_id, api_repo, n,
        CAST(row_number() OVER (PARTITION BY client_id ORDER BY n DESC, api_repo) AS INTEGER) AS rank
    FROM (SELECT client_id, api_repo, count(*) AS n FROM request_rows WHERE api_repo IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 3
