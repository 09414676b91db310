SELECT msg_id AS id, body AS text, is_spam::INT AS label
FROM messages
WHERE body IS NOT NULL AND is_spam IN (0, 1)
