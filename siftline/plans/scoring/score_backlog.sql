WITH
texts AS (
    SELECT msg_id AS id, body AS text, true AS collapse, 'models/spam_clf' AS model_dir
    FROM messages
    WHERE msg_id IS NOT NULL AND body IS NOT NULL AND msg_id NOT IN (SELECT id FROM predictions)
    QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at DESC NULLS LAST, body DESC) = 1
),
-- include: scores
SELECT id, pred, prob FROM scores
