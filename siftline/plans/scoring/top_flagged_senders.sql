WITH
texts AS (
    SELECT sender_id, body AS text, true AS collapse, 'models/spam_clf' AS model_dir
    FROM messages WHERE body IS NOT NULL AND sender_id IS NOT NULL
),
-- include: scores,
senders AS (SELECT sender_id, count(*) AS n_messages, count(*) FILTER (z > 0) AS n_flagged FROM scores GROUP BY 1)
SELECT row_number() OVER (ORDER BY n_flagged DESC, sender_id)::INT AS place, *, n_flagged / n_messages AS flagged_share
FROM senders
WHERE n_flagged > 0
QUALIFY place <= 100
