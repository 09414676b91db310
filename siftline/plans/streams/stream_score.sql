WITH
-- include: topic_items,
texts AS (SELECT *, true AS collapse, 'models/spam_clf' AS model_dir FROM items WHERE reason IS NULL),
-- include: scores
SELECT shard, seq, id, pred, prob FROM scores
