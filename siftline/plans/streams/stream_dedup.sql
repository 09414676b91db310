WITH
-- include: topic_items
SELECT DISTINCT id, sent_at, text FROM items WHERE reason IS NULL
