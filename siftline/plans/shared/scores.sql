-- From texts(text, collapse, model_dir, ...) to terms(doc, token, bucket, weight) and scores(..., z, prob, pred).
-- include: tokens,
placed AS (
    SELECT doc, token, model_dir, (hash % num_features)::INT AS bucket
    FROM occurrences JOIN docs USING (doc) JOIN saved_models USING (model_dir)
),
terms AS MATERIALIZED (
    SELECT placed.*, idf * coef AS weight FROM placed LEFT JOIN model_weights USING (model_dir, bucket)
),
scores AS (
    SELECT docs.*, intercept + coalesce(total, 0) AS z, 1 / (1 + exp(-z)) AS prob, (prob > 0.5)::INT AS pred
    FROM docs
    LEFT JOIN saved_models USING (model_dir)
    LEFT JOIN (SELECT doc, sum(weight ORDER BY bucket) AS total FROM terms GROUP BY doc) USING (doc)
)
