SELECT export_file, row_no, id, url, owner_id, name, description, language, created_at, forked_from, deleted, updated_at
FROM watchlist_rows
