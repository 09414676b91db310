WITH
-- include: topic_items,
schedule AS (SELECT created_at, max(model_dir) AS model_dir FROM saved_models GROUP BY 1),
texts AS (
    SELECT shard, seq, id, text, true AS collapse, model_dir
    FROM items ASOF LEFT JOIN schedule ON arrived_at >= created_at
    WHERE reason IS NULL
),
-- include: scores
SELECT shard, seq, id, model_dir, pred, prob FROM scores
