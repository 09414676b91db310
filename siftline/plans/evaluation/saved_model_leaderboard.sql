WITH
texts AS (
    SELECT is_spam AS label, body AS text, true AS collapse,
        unnest((SELECT list(model_dir) FROM saved_models)) AS model_dir
    FROM messages WHERE body IS NOT NULL AND is_spam IN (0, 1)
),
-- include: scores,
judged AS (SELECT model_dir AS name, label, (z > 0)::INT AS pred, z AS score FROM scores),
-- include: metrics
SELECT model_dir, coalesce(n, 0) AS n_rows, auc, f1, accuracy FROM saved_models LEFT JOIN metrics ON name = model_dir
