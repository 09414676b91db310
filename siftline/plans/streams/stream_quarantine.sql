WITH
-- include: topic_items
SELECT shard, seq, reason, payload FROM items WHERE reason IS NOT NULL
