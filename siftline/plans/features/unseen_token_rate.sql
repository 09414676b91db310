WITH
texts AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, body AS text, true AS collapse,
        unnest((SELECT list(model_dir) FROM saved_models)) AS model_dir
    FROM messages WHERE body IS NOT NULL
),
-- include: scores
SELECT docs.model_dir, received_date, count(DISTINCT doc) AS n_messages, count(token) AS n_tokens,
    count(token) - count(weight) AS n_unseen, n_unseen / nullif(n_tokens, 0) AS unseen_share
FROM docs LEFT JOIN terms USING (doc)
GROUP BY 1, 2
