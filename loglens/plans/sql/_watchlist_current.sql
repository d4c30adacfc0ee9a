-- Current watchlist: last row per decimal id by (export_file, row_no), deleted ids left out.
watchlist_current AS (
    SELECT idn AS id, url, owner_id, name,
        CASE WHEN language = '\N' THEN NULL ELSE language END AS language,
        CASE WHEN forked_from = '\N' THEN NULL ELSE try_cast(forked_from AS BIGINT) END AS forked_from,
        updated_at, export_file AS last_export
    FROM (
        SELECT *, row_number() OVER (PARTITION BY idn ORDER BY export_file DESC, row_no DESC) AS r
        FROM (SELECT *, try_cast(id AS BIGINT) AS idn FROM watchlist_rows WHERE regexp_full_match(id, '[0-9]+'))
        WHERE idn IS NOT NULL
    )
    WHERE r = 1 AND coalesce(deleted, '') <> '1'
)
