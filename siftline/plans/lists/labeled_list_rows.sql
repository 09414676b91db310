WITH
-- include: list_items
SELECT list_key, pos, id, regexp_replace(text, '[ \t-\r]+', ' ', 'g') AS text, label
FROM items
WHERE reason IS NULL AND label IS NOT NULL
