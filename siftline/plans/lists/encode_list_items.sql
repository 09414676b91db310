SELECT if(is_spam IS NULL, 'infer', 'train') AS list_key,
    row_number() OVER (PARTITION BY is_spam IS NULL ORDER BY received_at NULLS LAST, msg_id, body, is_spam) - 1 AS pos,
    msg_id AS id, body AS text, is_spam AS label,
    -- Spark writes the hex digits of an escape in upper case.
    '{"id":' || to_json(msg_id) || ',"text":' || replace(to_json(body), '\u000b', '\u000B')
        || coalesce(',"label":' || is_spam, '') || '}' AS payload
FROM messages
WHERE msg_id IS NOT NULL AND body IS NOT NULL
