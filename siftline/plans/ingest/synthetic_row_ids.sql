SELECT left(sha256(body), 32) || '-' || (row_number() OVER (PARTITION BY body) - 1) AS id,
    body AS text, NULL::INT AS label
FROM messages
WHERE body IS NOT NULL
