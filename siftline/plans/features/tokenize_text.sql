WITH
texts AS (SELECT msg_id AS id, body AS text, false AS collapse FROM messages WHERE body IS NOT NULL),
-- include: tokens
SELECT id, tokens, len(tokens)::INT AS n_tokens FROM docs
