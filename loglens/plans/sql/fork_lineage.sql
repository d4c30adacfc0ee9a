, newest AS (
    SELECT DISTINCT ON (try_cast(id AS BIGINT)) try_cast(id AS BIGINT) AS id, coalesce(deleted, '') = '1' AS deleted,
        try_cast(nullif(forked_from, '\N') AS BIGINT) AS parent
    FROM watchlist_rows WHERE regexp_full_match(id, '[0-9]+') AND try_cast(id AS BIGINT) IS NOT NULL
    ORDER BY try_cast(id AS BIGINT), export_file DESC, row_no DESC
), walk AS (
    SELECT id, deleted, [id] AS chain, parent AS next, coalesce(parent = id, false) AS loops FROM newest
    UNION ALL
    SELECT w.id, w.deleted, list_append(w.chain, w.next), n.parent, coalesce(list_contains(list_append(w.chain, w.next), n.parent), false)
    FROM walk w LEFT JOIN newest n ON n.id = w.next WHERE w.next IS NOT NULL AND NOT w.loops
)
SELECT id, CASE WHEN NOT loops THEN chain[-1] END AS root_id, len(chain) - 1 AS depth, chain
FROM walk WHERE NOT deleted AND (loops OR next IS NULL)
