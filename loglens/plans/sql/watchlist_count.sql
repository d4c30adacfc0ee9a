SELECT count(*) AS n FROM watchlist_rows
