WITH
texts AS (SELECT body AS text, false AS collapse FROM messages WHERE body IS NOT NULL AND is_spam IN (0, 1)),
-- include: tokens
SELECT (hash % 262144)::INT AS bucket, count(DISTINCT doc) AS doc_freq,
    ln(((SELECT count(*) FROM docs) + 1) / (doc_freq + 1)) AS idf
FROM occurrences
GROUP BY 1
