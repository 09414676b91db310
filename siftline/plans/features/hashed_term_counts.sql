WITH
texts AS (SELECT msg_id AS id, body AS text, false AS collapse FROM messages WHERE body IS NOT NULL),
-- include: tokens,
vectors AS (
    SELECT doc, list(bucket ORDER BY bucket) AS buckets, list(n ORDER BY bucket) AS counts
    FROM (SELECT doc, (hash % 262144)::INT AS bucket, count(*)::INT AS n FROM occurrences GROUP BY ALL)
    GROUP BY doc
)
SELECT id, coalesce(buckets, []) AS buckets, coalesce(counts, []) AS counts FROM docs LEFT JOIN vectors USING (doc)
