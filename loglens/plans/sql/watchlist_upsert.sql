SELECT id, url, owner_id, name, language, forked_from, updated_at, last_export FROM watchlist_current
