WITH
-- include: list_items,
texts AS (SELECT list_key, pos, text, true AS collapse FROM items WHERE reason IS NULL AND label IS NOT NULL),
-- include: tokens,
counts AS (SELECT doc, (hash % 16384)::INT AS bucket, count(*)::INT AS tf FROM occurrences GROUP BY ALL)
SELECT list_key, pos, bucket, tf,
    tf * ln(((SELECT count(*) FROM docs) + 1) / (count(*) OVER (PARTITION BY bucket) + 1)) AS weight
FROM counts JOIN docs USING (doc)
