SELECT msg_id AS id, is_spam::INT AS label,
    ('0x' || left(md5(msg_id || '|42'), 8))::BIGINT < 0.25 * 4294967296 AS is_test
FROM messages
WHERE msg_id IS NOT NULL AND body IS NOT NULL AND is_spam IN (0, 1)
