, e AS (
    SELECT id AS a, forked_from AS b FROM watchlist_current
    WHERE forked_from IN (SELECT id FROM watchlist_current) AND forked_from <> id
    UNION
    SELECT forked_from AS a, id AS b FROM watchlist_current
    WHERE forked_from IN (SELECT id FROM watchlist_current) AND forked_from <> id
), reach(id, r) AS (
    SELECT id, id FROM watchlist_current
    UNION
    SELECT reach.id, e.b FROM reach JOIN e ON reach.r = e.a
), comp AS (
    SELECT id, min(r) AS family_id FROM reach GROUP BY id
)
SELECT id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size FROM comp
