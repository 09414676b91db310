SELECT nullif(msg_id, '') AS id, nullif(body, '') AS text, is_spam AS label FROM messages
