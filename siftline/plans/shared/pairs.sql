-- The predictions that have a probability, each with its message's label.
pairs AS (
    SELECT predictions.*, label
    FROM predictions
    JOIN (SELECT msg_id AS id, max(is_spam)::INT AS label FROM messages WHERE is_spam IN (0, 1) GROUP BY 1) USING (id)
    WHERE prob BETWEEN 0 AND 1
)
