WITH
texts AS (
    SELECT msg_id AS id, body AS text, false AS collapse, 'models/spam_clf_wide' AS model_dir
    FROM messages WHERE body IS NOT NULL
),
-- include: scores
SELECT id, pred, prob FROM scores
