payloads AS (SELECT * FROM list_entries),
-- include: items
