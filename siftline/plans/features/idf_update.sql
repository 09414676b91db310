WITH
-- include: topic_items,
texts AS (SELECT text, true AS collapse FROM items WHERE reason IS NULL),
-- include: tokens,
model AS (SELECT * FROM saved_models WHERE model_dir = 'models/spam_clf'),
parts AS (
    SELECT (hash % (SELECT num_features FROM model))::INT AS bucket, count(DISTINCT doc) AS n
    FROM occurrences GROUP BY 1
    UNION ALL
    SELECT bucket, doc_freq FROM model_weights WHERE model_dir = 'models/spam_clf'
),
merged AS (
    SELECT bucket, sum(n)::BIGINT AS doc_freq, (SELECT num_docs FROM model) + (SELECT count(*) FROM docs) AS num_docs
    FROM parts GROUP BY bucket
)
SELECT *, ln((num_docs + 1) / (doc_freq + 1)) AS idf FROM merged
