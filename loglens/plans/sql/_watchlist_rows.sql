-- Parsed watchlist rows: CSV fields of every line that is neither empty nor the header.
watchlist_rows AS (
    SELECT export_file, row_no,
        u[1] AS id, u[2] AS url, u[3] AS owner_id, u[4] AS name, u[5] AS description, u[6] AS language,
        u[7] AS created_at, u[8] AS forked_from, u[9] AS deleted, u[10] AS updated_at
    FROM (
        SELECT export_file, row_no,
            list_transform(
                regexp_extract_all(',' || l, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                          THEN replace(substr(x, 2, len(x) - 2), '""', '"') ELSE x END) AS u
        FROM (SELECT export_file, row_no, regexp_replace(csv_line, '\r$', '') AS l FROM watchlist_csv)
        WHERE l <> '' AND l <> 'id,url,owner_id,name,description,language,created_at,forked_from,deleted,updated_at'
    )
)
