WITH
-- include: topic_items,
texts AS (
    SELECT *, true AS collapse, 'models/spam_clf' AS model_dir
    FROM items
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC NULLS LAST, shard DESC, seq DESC) = 1
),
-- include: scores
SELECT id, shard, seq, pred, prob FROM scores
